SELECT NULL::VARCHAR AS message_key, line AS message FROM text_lines
