-- Every match of a started, uncancelled delivery with its order, store, addresses and code versions.
-- uses: live_orders, live_consignments, live_addresses, live_store_paths, consignment_holiday_counts, waiting_statuses
WITH started AS (
    SELECT pk AS p_status, code AS con_status FROM enumerationvalues ANTI JOIN waiting_statuses USING (code)
), delivered AS (
    SELECT pk AS p_ofcorderdeliverytype FROM enumerationvalues WHERE code != 'INSTORE_PICKUP'
), origins AS (
    SELECT pk AS store_address, p_district AS from_state FROM live_addresses
), destinations AS (
    SELECT pk AS p_shippingaddress, p_district AS dest_state, p_postalcode AS dest_postcode, p_town AS dest_suburb
    FROM live_addresses
)
SELECT o.p_code AS ord_no, createdts AS ord_date, con_no, sent_ts AS stw_date, packed_ts AS con_packedts, con_status,
    store_no, store_name, from_state, dest_state, dest_postcode, dest_suburb, lifetime_count_ph,
    date_diff('minute', sent_ts, packed_ts) / 1440 - lifetime_count_ph AS fulfil_duration_elapsed,
    date_diff('minute', sent_ts, TIMESTAMP '2024-05-13') / 1440 - lifetime_count_ph AS current_age_days,
    if(fulfil_duration_elapsed <= 1, 1, 0) AS pass_1day,
    if(fulfil_duration_elapsed <= 2, 1, 0) AS pass_2day
FROM live_consignments AS c
JOIN live_orders AS o ON o.pk = c.p_order
JOIN consignment_holiday_counts ON con_no = c.p_code
JOIN started USING (p_status)
JOIN delivered USING (p_ofcorderdeliverytype)
JOIN live_store_paths USING (p_warehouse)
JOIN origins USING (store_address)
JOIN destinations USING (p_shippingaddress)
WHERE cancel_ts IS NULL
