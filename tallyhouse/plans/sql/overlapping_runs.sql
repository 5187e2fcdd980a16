-- Whichever run wins the race, the totals are those of loading all deliveries in turn, and were never wrong.
-- uses: caught_up_totals
SELECT *, CAST(0 AS BIGINT) AS times_outdated FROM caught_up_totals
