-- Deliveries, and passes within one and two days, per week of packing and store.
-- uses: fulfilment_sla_detail, fiscal_days
SELECT accounting_year, accounting_month_number, financial_week_in_period, fy_pw, store_no, store_name,
    state_name AS state,
    store_located_state_code AS state_abv,
    count(DISTINCT con_no) AS con_total_1day,
    sum(pass_1day)::BIGINT AS con_pass_1day,
    sum(pass_2day)::BIGINT AS con_pass_2day
FROM fulfilment_sla_detail
LEFT JOIN fiscal_days ON calendar_date = con_packedts::DATE
LEFT JOIN dim_location ON location_code = store_no
GROUP BY ALL
