-- The order table after every delivery is upserted in turn.
-- uses: ever_held
SELECT * FROM ever_held QUALIFY uuid IS NULL OR turn = max(turn) OVER (PARTITION BY uuid)
