SELECT * FROM customer ORDER BY c_custkey LIMIT 100
