-- However the feeds arrive, the refreshed report ends as the one counted in full.
-- uses: splits
SELECT * FROM splits
