SELECT a.taker AS a_doc_id, b.taker AS b_doc_id, c.taker AS c_doc_id,
       a.taking_user AS a_user_id, b.taking_user AS b_user_id, c.taking_user AS c_user_id
FROM arrows a JOIN arrows b ON b.taker = a.giver JOIN arrows c ON c.taker = b.giver AND c.giver = a.taker
WHERE a.taker < b.taker AND a.taker < c.taker
  AND a.taking_user <> a.giving_user AND b.taking_user <> b.giving_user AND c.taking_user <> c.giving_user
