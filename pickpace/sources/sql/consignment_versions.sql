-- Every row of consignments, with short names for its times.
SELECT *,
    p_senttowarehousedate AS sent_ts,
    p_consignmentpromisedate AS promise_ts,
    p_pickconfirmdate AS picked_ts,
    p_packeddate AS packed_ts,
    p_readyforpickupdate AS ready_ts,
    p_canceldate AS cancel_ts,
    coalesce(cancel_ts, packed_ts, picked_ts) AS activity_ts
FROM consignments
