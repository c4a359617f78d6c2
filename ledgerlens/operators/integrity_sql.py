"""Reference SQL (DuckDB) for the integrity checks, generated from the rule data."""

from ledgerlens.schema import PRIMARY_KEYS, TABLE_ORDER, rules_for


def _integrity_checks_sql() -> str:
    parts = []
    for table in TABLE_ORDER:
        rules = rules_for(table)
        for col in rules.not_null:
            parts.append(f"SELECT '{table}', 'not_null', '{col}', count(*) FILTER (WHERE {col} IS NULL) "
                         f"FROM {table}")
        for col, values in rules.domains.items():
            allowed = ", ".join(f"'{v}'" for v in values)
            parts.append(f"SELECT '{table}', 'domain', '{col}', count(*) FILTER "
                         f"(WHERE {col} IS NOT NULL AND {col} NOT IN ({allowed})) FROM {table}")
        for col, n in rules.max_lengths.items():
            parts.append(f"SELECT '{table}', 'max_length', '{col}', count(*) FILTER "
                         f"(WHERE length({col}) > {n}) FROM {table}")
        key = PRIMARY_KEYS[table]
        parts.append(f"SELECT '{table}', 'primary_key', '{key}', coalesce(sum(n), 0) FROM "
                     f"(SELECT {key}, count(*) AS n FROM {table} GROUP BY {key}) g "
                     f"WHERE {key} IS NULL OR n > 1")
        for col in rules.unique:
            parts.append(f"SELECT '{table}', 'unique', '{col}', coalesce(sum(n), 0) FROM "
                         f"(SELECT {col}, count(*) AS n FROM {table} WHERE {col} IS NOT NULL "
                         f"GROUP BY {col}) g WHERE n > 1")
        for col, parent, pk in rules.foreign_keys:
            parts.append(f"SELECT '{table}', 'foreign_key', '{col}', count(*) FROM {table} c "
                         f"WHERE c.{col} IS NOT NULL AND NOT EXISTS "
                         f"(SELECT 1 FROM {parent} p WHERE p.{pk} = c.{col})")
    body = "\nUNION ALL\n".join(parts)
    return ("SELECT col0 AS table_name, col1 AS rule, col2 AS column_name, "
            f"CAST(col3 AS BIGINT) AS n_violations FROM (\n{body}\n) t(col0, col1, col2, col3)")


INTEGRITY_CHECKS_SQL = _integrity_checks_sql()
