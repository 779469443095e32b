-- uses: build_fact_occupancy
SELECT * FROM build_fact_occupancy
