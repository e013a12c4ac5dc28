-- The seams that filled programs own.
SELECT seam.*, program.block AS program
FROM labelled_blocks AS seam
JOIN program_blocks AS program USING (file_path, line_no, program_slot)
WHERE seam.label = 'Seam number' AND program.is_filled
