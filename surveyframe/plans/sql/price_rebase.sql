-- Factor per year converting that year's dollars into 2016 dollars.
SELECT year, cpi_rs, (SELECT cpi_rs FROM price_index WHERE year = 2016) / nullif(cpi_rs, 0) AS adj
FROM price_index
