-- The statuses in which a consignment waits for a picker.
SELECT unnest(['SENT_TO_WAREHOUSE', 'WAVED']) AS code
