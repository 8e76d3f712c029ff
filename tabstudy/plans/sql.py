"""DuckDB statements of the clan cleaning steps, composed into the jobs' result SQL.

They state the same rules as the Spark code in plain SQL over the ``clan_snapshots``
view, so the two engines can be compared on the same tables.
"""

from __future__ import annotations

from tabstudy.plans.clan import INTEGER_COLUMNS

_TEXT_COLUMNS = {"war_wins"}
_DOUBLE_COLUMNS = {"mean_member_level", "mean_member_trophies"}


def _cast_sql(c: str) -> str:
    if c in _TEXT_COLUMNS:
        t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
        return (
            f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
            f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?)', 1) || "
            f"coalesce(nullif(regexp_extract({t}, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END"
        )
    if c in _DOUBLE_COLUMNS:
        return (f"CASE WHEN NOT isnan({c}) AND {c} > -2147483649 AND {c} < 2147483648 "
                f"THEN CAST(trunc({c}) AS INTEGER) END")
    return f"CASE WHEN {c} BETWEEN -2147483648 AND 2147483647 THEN CAST({c} AS INTEGER) END"


CAST_INTEGERS_SELECT = ",\n  ".join(f"{_cast_sql(c)} AS {c}" for c in INTEGER_COLUMNS)

RECODED_CTE = f"""recoded AS (
  SELECT clan_tag, scraped_at,
  CAST(clan_type = 'open' AS INTEGER) AS clan_type,
  CAST(isFamilyFriendly = 'True' AS INTEGER) AS isFamilyFriendly,
  {CAST_INTEGERS_SELECT}
  FROM clan_snapshots)"""

_STATS = ",\n  ".join(f"CAST(trunc(avg({c})) AS INTEGER) AS m_{c}" for c in INTEGER_COLUMNS)

_FILLED = ",\n  ".join(f"coalesce(r.{c}, s.m_{c}) AS {c}" for c in INTEGER_COLUMNS)

CLEANED_CTE = f"""{RECODED_CTE},
stats AS (
  SELECT {_STATS},
  count(*) FILTER (WHERE clan_type = 1) AS ones_t, count(*) FILTER (WHERE clan_type = 0) AS zeros_t,
  count(*) FILTER (WHERE isFamilyFriendly = 1) AS ones_f, count(*) FILTER (WHERE isFamilyFriendly = 0) AS zeros_f
  FROM recoded),
cleaned AS (
  SELECT r.clan_tag, r.scraped_at,
  coalesce(r.clan_type, CASE WHEN s.ones_t > s.zeros_t THEN 1 WHEN s.zeros_t > 0 THEN 0 END) AS clan_type,
  coalesce(r.isFamilyFriendly, CASE WHEN s.ones_f > s.zeros_f THEN 1 WHEN s.zeros_f > 0 THEN 0 END) AS isFamilyFriendly,
  {_FILLED}
  FROM recoded r CROSS JOIN stats s)"""

# Unsigned 32-bit key hash, as in the Spark splitter: first 8 hex digits of md5.
def key_hash_sql(salt: str, key: str = "clan_tag") -> str:
    return f"CAST(('0x' || substr(md5('{salt}' || {key}), 1, 8)) AS BIGINT)"
