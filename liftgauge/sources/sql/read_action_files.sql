-- uses: parsed_lines
select * exclude (line_text, reason) from parsed_lines where reason is null
