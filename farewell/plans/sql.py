"""Shared pieces of the DuckDB statements that state, table by table, what the
core jobs return. Each job module builds its own statement from these; the
tests run them on small tables and compare with the Spark result."""

# Outer whitespace as Python's str.strip() sees it, in RE2 syntax.
WS = (r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
      r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def strip_ws(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def clean_quote(expr: str) -> str:
    """The parting-words cleaner in DuckDB."""
    stripped = strip_ws(f"trim({strip_ws(expr)}, '\"')")
    ended = f"(CASE WHEN regexp_matches({stripped}, '[.!?]$') THEN {stripped} ELSE {stripped} || '.' END)"
    cased = (f"array_to_string(list_transform(string_split({ended}, '. '), "
             f"lambda x: upper(substring(x, 1, 1)) || lower(substring(x, 2))), '. ')")
    return f"(CASE WHEN coalesce({expr}, '') = '' THEN '' ELSE {cased} END)"


def integer_text(expr: str) -> str:
    return f"CAST(CAST(trunc(TRY_CAST({expr} AS DOUBLE)) AS BIGINT) AS VARCHAR)"


def is_true(expr: str) -> str:
    return f"({expr} IS NOT DISTINCT FROM 'TRUE')"


def score(prefix: str = "") -> str:
    return " + ".join(f"CAST({is_true(prefix + c)} AS BIGINT)"
                      for c in ("ack_gesture", "ack_speak", "ack_look", "ack_smile"))


ELIMINATION_ORDER_CTE = """
elimination_order AS (
  SELECT season, season_name, episode, voted_out, voted_out_id, version,
         CASE WHEN season IS NULL THEN NULL
              ELSE row_number() OVER (PARTITION BY season ORDER BY first_line) END AS vote,
         first_line
  FROM (SELECT season, season_name, episode, voted_out, voted_out_id, version,
               min(line_no) AS first_line
        FROM vote_history WHERE version = 'US'
        GROUP BY season, season_name, episode, voted_out, voted_out_id, version) t)"""

LOOKUP_CTE = ELIMINATION_ORDER_CTE + """,
lookup AS (
  SELECT e.season, e.season_name, e.episode, e.voted_out, e.voted_out_id, e.version, e.vote,
         d.castaway_id, d.full_name, d.date_of_birth, d.gender, d.personality_type, d.occupation
  FROM elimination_order e
  JOIN castaway_details d ON e.voted_out_id IS NOT DISTINCT FROM d.castaway_id)"""


def reactions_cte(sheet: str = "reaction_sheet") -> str:
    return LOOKUP_CTE + f""",
reactions AS (
  SELECT {integer_text('l.season')} AS season, l.season_name, l.vote,
         {integer_text('l.episode')} AS episode, s.castaway, l.full_name, l.castaway_id,
         l.gender, l.date_of_birth, l.personality_type, l.occupation,
         {is_true('s.acknowledge')} AS acknowledge, {is_true('s.ack_look')} AS ack_look,
         {is_true('s.ack_speak')} AS ack_speak, {is_true('s.ack_gesture')} AS ack_gesture,
         {is_true('s.ack_smile')} AS ack_smile, s.ack_quote,
         {score('s.')} AS ack_score
  FROM {sheet} s JOIN lookup l ON s.season = TRY_CAST(l.season AS DOUBLE) AND s.vote = l.vote)"""


REACTIONS_CTE = reactions_cte()

QUOTES_CTE = REACTIONS_CTE + f""",
quotes AS (
  SELECT CAST(season AS BIGINT) AS season, season_name, CAST(episode AS BIGINT) AS episode,
         gender, castaway_id, castaway, full_name, acknowledge, ack_score,
         {clean_quote('ack_quote')} AS ack_quote_clean
  FROM reactions WHERE ack_quote IS DISTINCT FROM '')"""


def half_up(total: str, n: str) -> str:
    return f"((200 * CAST({total} AS BIGINT) + {n}) // (2 * {n}))"


SUMMARY_CTE = REACTIONS_CTE + f""",
per_season AS (
  SELECT CAST(season AS BIGINT) AS season, count(*) AS n, CAST(sum(ack_score) AS BIGINT) AS total
  FROM reactions GROUP BY 1),
series AS (SELECT CAST(sum(n) AS BIGINT) AS n, CAST(sum(total) AS BIGINT) AS total FROM per_season),
season_summary AS (
  SELECT p.season, s.season_name, s.n_cast, s.location,
         string_split(s.location, ' ')[-1] AS country,
         CAST({half_up('p.total', 'p.n')} AS DOUBLE) / 100 AS mean_ack_score,
         CAST({half_up('t.total', 't.n')} AS DOUBLE) / 100 AS series_score,
         CAST({half_up('p.total', 'p.n')} - {half_up('t.total', 't.n')} AS DOUBLE) / 100
           AS season_score_diff
  FROM per_season p CROSS JOIN series t
  JOIN seasons s ON s.version = 'US' AND s.season = p.season)"""
