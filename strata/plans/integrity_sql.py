"""Reference SQL (DuckDB dialect) for the key checks."""

from __future__ import annotations

from strata.plans.integrity import FOREIGN_KEYS, PRIMARY_KEYS

CHECK_PRIMARY_KEY = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, '{k}' AS key_column,
       count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS duplicate_keys,
       coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS null_keys,
       count(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0
         AND coalesce(sum(n) FILTER (WHERE k IS NULL), 0) = 0 AS passed
FROM (SELECT {k} AS k, count(*) AS n FROM {t} GROUP BY {k})""" for t, k in PRIMARY_KEYS)

CHECK_FOREIGN_KEYS = "\nUNION ALL\n".join(f"""
SELECT '{c}.{cc}' AS child, '{p}.{pc}' AS parent, count(*) AS orphan_rows,
       count(DISTINCT {cc}) AS orphan_keys, count(*) = 0 AS passed
FROM {c} WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"""
    for c, cc, p, pc, _ in FOREIGN_KEYS)
