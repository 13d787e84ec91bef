-- The calendar with each day's week label.
SELECT *, printf('FY%dP%02dW%d', accounting_year, accounting_month_number, financial_week_in_period) AS fy_pw
FROM dim_date
