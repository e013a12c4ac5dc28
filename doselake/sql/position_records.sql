-- The seam records that have a doser, a program number and a seam number.
SELECT * FROM seam_records WHERE doser IS NOT NULL AND program IS NOT NULL AND seam IS NOT NULL
