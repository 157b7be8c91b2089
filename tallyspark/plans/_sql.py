"""Fragments for the DuckDB expected-result SQL kept beside each report.

The expected-result SQL states, in plain SQL over the same tables, what each report
returns; the tests run it in DuckDB and compare. It is never executed by the jobs.
"""

WS = r"[ \t\n\r\x0B\f]"


def strip(x: str) -> str:
    """Remove surrounding ASCII white space."""
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def blank_null(x: str) -> str:
    """Stripped text, null when empty."""
    return f"nullif({strip(x)}, '')"


def plain_decimal(x: str, precision: int, scale: int) -> str:
    """A plain decimal text as ``DECIMAL(precision, scale)``, else null."""
    s = strip(x)
    return (f"CASE WHEN regexp_full_match({s}, '-?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST({s} AS DECIMAL({precision},{scale})) END")


def grouped_decimal(x: str, precision: int, scale: int) -> str:
    """As ``plain_decimal``, also with commas between thousands and double quotes around the text."""
    s = strip(x)
    number = "-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\\.[0-9]+)?"
    return (f"CASE WHEN regexp_full_match({s}, '{number}|\"{number}\"') "
            f"THEN TRY_CAST(translate({s}, '\",', '') AS DECIMAL({precision},{scale})) END")


# Access-log lines split into tokens, with the positional fields every log report uses.
LOG_FIELDS = rf"""
tok AS (
  SELECT *, regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS t FROM weblog_lines
),
f AS (
  SELECT file_name, line_no, line, received_at, len(t) AS n_tokens, t[1] AS host, t[4] AS time_token,
         regexp_replace(t[4], '^\[', '') AS ts_text,
         CASE WHEN regexp_full_match(substr(regexp_replace(t[4], '^\[', ''), 1, 20),
                   '[0-9]{{2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN try_strptime(substr(regexp_replace(t[4], '^\[', ''), 1, 20), '%d/%b/%Y:%H:%M:%S') END AS ts,
         substr(t[4], 5, 3) || '-' || substr(t[4], 9, 4) AS month,
         t[7] AS url, split_part(t[7], '?', 1) AS path, t[9] AS status,
         CASE WHEN regexp_full_match(t[10], '[+-]?[0-9]+') THEN TRY_CAST(t[10] AS BIGINT) END AS bytes,
         t[11] AS referrer_token,
         CASE WHEN len(t) >= 3 THEN split_part(t[len(t) - 2], '/', 1) END AS browser
  FROM tok
)"""
