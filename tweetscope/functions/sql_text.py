"""The token, length, case and hour rules written as portable SQL.

These are the SQL forms (DuckDB dialect) of ``tweetscope.functions``. The
SQL statements kept next to each operator are built from them, so a query
and its SQL statement share one definition of every rule.
"""

from __future__ import annotations


def tokens_sql(t: str) -> str:
    """Single-space tokens, trailing empty pieces dropped."""
    return f"(CASE WHEN {t} <> '' AND rtrim({t}, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim({t}, ' '), ' ') END)"


def utf16_length_sql(t: str) -> str:
    """Length in UTF-16 code units: characters beyond U+FFFF count twice."""
    return f"length(regexp_replace({t}, '[\\x{{10000}}-\\x{{10FFFF}}]', 'xx', 'g'))"


def lower_sql(t: str) -> str:
    """Unicode default lower-casing, including dotted capital I and final sigma."""
    return (
        f"regexp_replace(lower(replace({t}, 'İ', 'i̇')), '(\\p{{L}}\\p{{M}}*)σ([^\\p{{L}}\\p{{M}}]|$)', '\\1ς\\2', 'g')"
    )


def local_hour_sql(utc_ms: str, offset_s: str) -> str:
    """Hour of day after shifting epoch milliseconds by an offset in seconds."""
    return f"CAST(((({utc_ms} + CAST({offset_s} AS BIGINT) * 1000) % 86400000 + 86400000) % 86400000) // 3600000 AS INTEGER)"


def filtered_words_sql(table: str, keys: str = "", where: str = "TRUE", min_length: int = 2) -> str:
    """Rows ``(keys..., word)`` of kept, lower-cased, non-stop token occurrences."""
    k = f"{keys}, " if keys else ""
    return f"""(
  SELECT {k}{lower_sql('tok')} AS word
  FROM (SELECT {k}unnest({tokens_sql('tweet_text')}) AS tok FROM {table} WHERE {where})
  WHERE {utf16_length_sql('tok')} >= {min_length}
) AS fw
WHERE fw.word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)"""


def java_double_text_sql(x: str) -> str:
    """JVM layout of a double with the shortest digits that read back (see
    ``functions.format``): the first ``%.Ne`` precision that round-trips,
    laid out as a plain decimal in [0.001, 10^7) and as ``d.dddE<n>`` outside."""
    sci = (
        f"list_filter(list_transform(range(0, 17), lambda p: printf('%.' || p || 'e', CAST({x} AS DOUBLE))), "
        f"lambda c: CAST(c AS DOUBLE) = CAST({x} AS DOUBLE))[1]"
    )
    pattern = r"'^(-?)([0-9])(?:\.([0-9]+))?e([+-][0-9]+)$'"
    sign = f"regexp_extract({sci}, {pattern}, 1)"
    lead = f"regexp_extract({sci}, {pattern}, 2)"
    frac = f"regexp_extract({sci}, {pattern}, 3)"
    exp = f"CAST(regexp_extract({sci}, {pattern}, 4) AS INTEGER)"
    digits = f"({lead} || {frac})"
    point = f"({exp} + 1)"
    n = f"length({digits})"
    plain = (
        f"CASE WHEN {point} <= 0 THEN '0.' || repeat('0', -{point}) || {digits} "
        f"WHEN {point} >= {n} THEN {digits} || repeat('0', {point} - {n}) || '.0' "
        f"ELSE substr({digits}, 1, {point}) || '.' || substr({digits}, {point} + 1) END"
    )
    scientific = f"{lead} || '.' || CASE WHEN {frac} = '' THEN '0' ELSE {frac} END || 'E' || CAST({exp} AS VARCHAR)"
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL "
        f"WHEN isnan(CAST({x} AS DOUBLE)) THEN 'NaN' "
        f"WHEN CAST({x} AS DOUBLE) = 'infinity'::DOUBLE THEN 'Infinity' "
        f"WHEN CAST({x} AS DOUBLE) = '-infinity'::DOUBLE THEN '-Infinity' "
        f"WHEN CAST({x} AS DOUBLE) = 0 THEN {sign} || '0.0' "
        f"WHEN abs(CAST({x} AS DOUBLE)) >= 0.001 AND abs(CAST({x} AS DOUBLE)) < 10000000 THEN {sign} || ({plain}) "
        f"ELSE {sign} || ({scientific}) END)"
    )
