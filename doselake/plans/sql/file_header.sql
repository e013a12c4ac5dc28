SELECT file_path, header FROM logs
