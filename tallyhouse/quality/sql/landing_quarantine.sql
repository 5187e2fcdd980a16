-- uses: landed_faults
SELECT * FROM landed_faults
