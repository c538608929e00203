WITH raw AS ({{shared/parsed_lines}})
{{shared/clean}}
