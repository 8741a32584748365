-- The readable lines of sheets with a full header, their fields matched by heading.
WITH files AS (
    SELECT DISTINCT file_id, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM trade_inbox
), numbered AS (
    SELECT file_id, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) || ',' AS line FROM files
), split AS (
    SELECT file_id, line_no,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line, '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM numbered
    WHERE regexp_full_match(line, '(("([^"]|"")*"|[^",][^,]*|),){5}')
), named AS (
    SELECT body.file_id, body.line_no,
           body.fields[list_position(head.fields, 'Date YYYY-MM-DD')] AS trade_date,
           body.fields[list_position(head.fields, 'Ticker')] AS ticker,
           body.fields[list_position(head.fields, 'Trade price use dot for decimal')] AS price_text,
           body.fields[list_position(head.fields, 'Currency code')] AS currency_code,
           body.fields[list_position(head.fields, 'Amount + for buy - for sell')] AS amount_text
    FROM split AS body JOIN split AS head ON head.file_id = body.file_id AND head.line_no = 1 AND body.line_no > 1
    WHERE list_has_all(head.fields, [
        'Date YYYY-MM-DD', 'Ticker', 'Trade price use dot for decimal', 'Currency code', 'Amount + for buy - for sell'
    ])
)
SELECT file_id, line_no, trade_date, ticker,
       try_cast(regexp_extract(price_text, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE) AS trade_price,
       currency_code,
       try_cast(regexp_extract(amount_text, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE) AS amount
FROM named
WHERE (price_text IS NULL OR isfinite(trade_price)) AND (amount_text IS NULL OR isfinite(amount))
