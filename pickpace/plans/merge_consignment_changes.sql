-- The state that the merged table ends in, however the feed is cut into batches.
-- uses: newest_consignments
SELECT pk, version_no, p_code, p_order, p_warehouse, p_status, p_packeddate, p_canceldate, modifiedts
FROM newest_consignments
