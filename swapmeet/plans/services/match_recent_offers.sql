SELECT DISTINCT msg_partition, msg_offset, doc_id, streamOfferGuid, dbOfferGuid, updated_at
FROM topic_matches
WHERE epoch_us(updated_at) >= epoch_us(make_timestamp(epoch_us(ts)) - INTERVAL 1 MONTH)
