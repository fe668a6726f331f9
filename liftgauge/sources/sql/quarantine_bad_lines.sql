-- uses: parsed_lines
select file_name, line_no, line_text, reason from parsed_lines where reason is not null
