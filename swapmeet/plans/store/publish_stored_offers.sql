SELECT doc_id,
       '{' || concat_ws(
           ',',
           '"offerGuid":' || to_json(offer_guid)::VARCHAR,
           '"userId":' || user_id,
           '"give":' || to_json(give)::VARCHAR,
           '"take":' || to_json(take)::VARCHAR
       ) || '}' AS payload
FROM offers
