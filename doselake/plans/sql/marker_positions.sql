SELECT file_path, label, position FROM header_labels
