"""DuckDB SQL fragments for CSV records and date strings, shared by the other ``_sql`` modules."""

WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
PADDING_CHARS = rf"{WHITESPACE_CHARS}\x{{FEFF}}"
BACKUP_TIME_FORMAT = "'%Y-%m-%d %H:%M:%S'"

TIME_COLUMNS = (
    "created_at last_login add_time edit_time stock_date stop_calculate_date".split()
)
COLUMNS = {
    "inbound_lines": "organization_id warehouse_id sortir_id sortir_line_id customer_id pallet_id "
    "ean sku qty expiry_text note_text add_time edit_time".split(),
    "stock_history": "id organization_id warehouse_id sortir_id sortir_line_id customer_id "
    "pallet_id ean qty_pallet qty_each packey sku stock_date status stop_calculate_date note_text "
    "udf01 udf02 udf03 udf04 udf05 current_version opr_seq_flag add_who add_time edit_who "
    "edit_time".split(),
    "sku_warehouse": "organization_id customer_id sku warehouse_id pack_id".split(),
    "pack_details": "organization_id customer_id pack_id pack_uom qty".split(),
    "app_users": "id name username email active created_at last_login".split(),
    "posts": "user_id title created_at".split(),
}
NUMBER_TYPES = {
    "id": "BIGINT",
    "user_id": "BIGINT",
    "sortir_id": "BIGINT",
    "sortir_line_id": "INTEGER",
    "active": "INTEGER",
    "current_version": "INTEGER",
    "opr_seq_flag": "INTEGER",
    "qty": "DECIMAL(18,3)",
    "qty_pallet": "DECIMAL(18,3)",
    "qty_each": "DECIMAL(28,3)",
}


def is_text_column(column: str) -> bool:
    return column not in TIME_COLUMNS and column not in NUMBER_TYPES


def record(columns: list[str]) -> str:
    """Return SQL that serializes the columns as one CSV record."""
    field_exprs = (
        (
            f"strftime({name}, {BACKUP_TIME_FORMAT})"
            if name in TIME_COLUMNS
            else f"{name}::VARCHAR"
        )
        for name in columns
    )
    return " || ',' || ".join(
        f"""coalesce('"' || replace({expr}, '"', '""') || '"', '')"""
        for expr in field_exprs
    )


def blank(expr: str) -> str:
    return f"regexp_full_match({expr}, '[{WHITESPACE_CHARS}]*')"


def strip_padding_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{PADDING_CHARS}]+|[{PADDING_CHARS}]+$', '', 'g')"


def normalize_date_sql(expr: str, utc_offset_minutes: int = 0) -> str:
    """Return SQL that normalizes a date string to the backup format at the given UTC offset."""
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    iso_pattern = rf"\d{{4}}-\d\d-\d\dT{time_pattern}(\.\d+)?"
    iso_timestamp = f"try_strptime({expr}[1:19], '%Y-%m-%dT%H:%M:%S')"

    def convert_timezone_sql(
        timestamp: str, sign: str, hours: str, minutes: str
    ) -> str:
        source_offset = f"({sign} || '1')::INT * ({hours}::INT * 60 + {minutes}::INT)"
        return f"{timestamp} + to_minutes({utc_offset_minutes} - {source_offset})"

    def parse_numeric_date_sql(date_format: str) -> str:
        formats = f"['{date_format}', '{date_format} %H:%M', '{date_format} %H:%M:%S']"
        return f"try_strptime(replace({expr}, '-', '/'), {formats})"

    js_timestamp = f"try_strptime({expr}[5:24], '%b %d %Y %H:%M:%S')"
    return rf"""CASE
        WHEN {blank(expr)} THEN NULL
        WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') THEN {expr} || ' 00:00:00'
        ELSE coalesce(strftime(CASE
            WHEN regexp_full_match({expr}, '(?s)(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{{2}} '
                    || '\d\d \d{{4}} {time_pattern} GMT[+-]\d{{4}}( \(.*\))?')
                THEN {convert_timezone_sql(js_timestamp, f"{expr}[29]", f"{expr}[30:31]", f"{expr}[32:33]")}
            WHEN regexp_full_match({expr}, '{iso_pattern}') THEN {iso_timestamp}
            WHEN regexp_full_match({expr}, '{iso_pattern}Z') THEN {iso_timestamp} + to_minutes({utc_offset_minutes})
            WHEN regexp_full_match({expr}, '{iso_pattern}[+-]\d\d:\d\d')
                THEN {convert_timezone_sql(iso_timestamp, f"{expr}[-6]", f"{expr}[-5:-4]", f"{expr}[-2:]")}
            WHEN regexp_full_match({expr}, '\d\d?[/-]\d\d?[/-]\d{{4}}( \d\d?:\d\d(:\d\d)?)?')
                THEN coalesce({parse_numeric_date_sql("%m/%d/%Y")}, {parse_numeric_date_sql("%d/%m/%Y")})
        END, {BACKUP_TIME_FORMAT}), {expr})
    END"""
