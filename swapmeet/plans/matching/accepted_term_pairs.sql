SELECT take, give FROM accepted WHERE take IN (SELECT take FROM offers UNION SELECT take FROM offer_rows)
