SELECT file_path, position, label, program_slot, seam_slot FROM header_labels
