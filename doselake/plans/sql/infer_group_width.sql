SELECT file_path, kind, width FROM logs WHERE kind <> 'production'
