-- The pickup promises that can be judged: the parcel is ready, or the time has passed.
-- uses: fair_promises
SELECT * FROM fair_promises WHERE ready_ts IS NOT NULL OR promise_ts < DATE '2024-05-13'
