-- uses: versions_of_orders
SELECT * FROM versions_of_orders
