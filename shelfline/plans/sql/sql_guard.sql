, stripped AS (
  SELECT submission_id,
         regexp_replace(
           regexp_replace(
             regexp_replace(sql_text, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''),
             '[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', ''),
           ';+$', '') AS statement
  FROM sql_submissions
)
SELECT submission_id, statement,
       coalesce(regexp_matches(statement, '(?i)^(select|with|describe|show)([^\pL\pN_]|$)')
                AND NOT contains(statement, ';'), false) AS passes_text_check
FROM stripped
