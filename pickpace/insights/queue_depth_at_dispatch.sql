-- Every consignment checked against those sent to its warehouse before it.
-- uses: warehouse_stays
SELECT this.con_pk, this.p_warehouse, this.sent_ts,
    count(*) FILTER (earlier.finish_ts > this.sent_ts) AS queue_depth,
    count(*) FILTER (earlier.sent_ts >= this.sent_ts - INTERVAL 24 HOUR) AS sent_last_24h
FROM warehouse_stays AS this
LEFT JOIN warehouse_stays AS earlier ON earlier.p_warehouse = this.p_warehouse AND earlier.sent_ts < this.sent_ts
GROUP BY ALL
