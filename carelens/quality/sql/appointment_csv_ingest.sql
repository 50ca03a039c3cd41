WITH $desk_lines
SELECT * FROM accepted_lines
