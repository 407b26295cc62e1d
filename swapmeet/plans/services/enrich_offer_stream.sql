SELECT offerGuid, userId, give, take, email, fname, lname FROM offer_rows LEFT JOIN users ON user_id = userId
