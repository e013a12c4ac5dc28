SELECT file_path, program.position AS program_position, seam.position AS seam_position
FROM header_labels AS program
JOIN header_labels AS seam USING (file_path, program_slot)
WHERE program.label = 'Program number' AND seam.label = 'Seam number'
