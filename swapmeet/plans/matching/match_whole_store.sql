SELECT a.doc_id AS a_doc_id, b.doc_id AS b_doc_id, a.offer_guid AS a_guid, a.user_id AS a_user_id,
       b.offer_guid AS b_guid, b.user_id AS b_user_id, a.user_id = b.user_id AS same_user
FROM offers a
JOIN suiting_texts s USING (give, take)
JOIN offers b ON b.give = s.other_give AND b.take = s.other_take AND a.doc_id < b.doc_id
