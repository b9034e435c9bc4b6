"""Schemas for the input and output tables, and mappings from file headers to column names."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cartwake.config import Wording

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a flat schema of nullable columns."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def text_columns(*names: str) -> dict[str, DataType]:
    """Map each column name to the string type, for use with `build_schema`."""
    return dict.fromkeys(names, TEXT)


# Analytics export fields in positional order. The export's own header is off by one column and cannot be used.
EXPORT_COLUMNS = (
    "user_id",
    "stream_name",
    "namespace_id",
    "event_count",
    "sessions",
    "avg_session_duration",
    "purchase_revenue",
    "transactions",
    "active_users",
    "key_events",
    "label",
)
# Customer phone columns, in order of preference.
PHONE_COLUMNS = ("contact_phone", "member_phone", "recipient_phone")
CUSTOMER_COLUMNS = (
    "customer_id",
    "full_name",
    "email",
    *PHONE_COLUMNS,
    "total_spend_raw",
    "order_count",
)
LEDGER_COLUMNS = (
    "send_date",
    "cooldown_until",
    "full_name",
    "phone",
    "email",
    "tier",
    "customer_value",
    "event_count",
    "total_spend_raw",
    "customer_id",
    "batch",
    "note",
)
REVIEW_COLUMNS = (
    "full_name",
    "phone",
    "email",
    "tier",
    "customer_value",
    "event_count",
    "key_events",
    "sessions",
    "total_spend_raw",
    "order_count",
    "message_type",
    "customer_id",
)
ORDER_EXTRACT_COLUMNS = ("order_date", "customer_name", "email", "amount")
ORDER_COLUMNS = (*ORDER_EXTRACT_COLUMNS, "status")

INPUT_SCHEMAS = {
    "visitor_activity": build_schema(
        row_id=LONG, export_date=DATE, **text_columns(*EXPORT_COLUMNS)
    ),
    "export_lines": build_schema(
        file_name=TEXT, line_no=LONG, export_date=DATE, line_text=TEXT
    ),
    "customer_snapshots": build_schema(
        customer_row=LONG, snapshot_date=DATE, **text_columns(*CUSTOMER_COLUMNS)
    ),
    "member_profiles": build_schema(
        **text_columns("customer_id", "full_name", "email", "phone"),
        join_date=DATE,
        member_level=TEXT,
        order_count=LONG,
    ),
    "send_ledger": build_schema(seq=LONG, **text_columns(*LEDGER_COLUMNS)),
    "opt_out_lists": build_schema(list_date=DATE, cell_a=TEXT, cell_b=TEXT),
    "shop_orders": build_schema(order_id=LONG, **text_columns(*ORDER_COLUMNS)),
    "order_updates": build_schema(
        update_id=LONG,
        order_id=LONG,
        updated_at=TimestampType(),
        **text_columns(*ORDER_COLUMNS),
    ),
    "test_accounts": build_schema(account_name=TEXT),
    "events": build_schema(
        event_id=LONG,
        ts=TimestampNTZType(),
        user_id=LONG,
        event_type=TEXT,
        value=DOUBLE,
    ),
    "trial_candidates": build_schema(
        trial_id=LONG,
        trial_date=DATE,
        **text_columns("customer_id", "email", "tier", "customer_value"),
        event_count=LONG,
        key_events=LONG,
        sessions=LONG,
        held_out=BooleanType(),
    ),
    "trial_orders": build_schema(order_id=LONG, **text_columns(*ORDER_COLUMNS)),
}

CLEAN_EXPORT_SCHEMA = build_schema(
    file_name=TEXT,
    line_no=LONG,
    export_date=DATE,
    **text_columns("user_id", "stream_name", "namespace_id"),
    event_count=LONG,
    sessions=LONG,
    avg_session_duration=DOUBLE,
    purchase_revenue=MONEY,
    transactions=LONG,
    active_users=LONG,
    key_events=LONG,
    label=TEXT,
)
LEDGER_SCHEMA = build_schema(
    seq=LONG,
    **text_columns(*LEDGER_COLUMNS)
    | {"send_date": DATE, "cooldown_until": DATE, "event_count": LONG},
)
ORDER_EXTRACT_SCHEMA = build_schema(
    order_date=DATE, customer_name=TEXT, email=TEXT, amount=MONEY
)
RUN_SUMMARY_SCHEMA = build_schema(
    **dict.fromkeys(
        ["run_date", "activity_from", "activity_to", "snapshot_date"], DATE
    ),
    is_stale=BooleanType(),
    **dict.fromkeys(
        ["activity_rows", "tier_a", "tier_b", "tier_c", "unmatched_ids"], LONG
    ),
    **dict.fromkeys(["matched_with_phone", "new_members", "candidates"], LONG),
    **dict.fromkeys(
        [
            "excluded_cooldown",
            "excluded_opt_out",
            "excluded_duplicate",
            "audience_size",
        ],
        LONG,
    ),
    **dict.fromkeys(["excluded_same_day", "final_size"], LONG),
)

# Chinese headers in the customer report and the send log, mapped to column names.
CUSTOMER_HEADERS = {
    "顧客 ID": "customer_id",
    "全名": "full_name",
    "電郵": "email",
    "聯絡電話": "contact_phone",
    "會員綁定手機號碼": "member_phone",
    "收件人電話": "recipient_phone",
    "累積金額": "total_spend_raw",
    "訂單數": "order_count",
}
LEDGER_HEADERS = {
    "發送日期": "send_date",
    "冷卻到期日": "cooldown_until",
    "全名": "full_name",
    "WhatsApp電話": "phone",
    "電郵": "email",
    "意向程度": "tier",
    "客戶價值": "customer_value",
    "GA4_事件數": "event_count",
    "累積消費金額": "total_spend_raw",
    "顧客ID": "customer_id",
    "發送批次": "batch",
    "備註": "note",
}
# Chinese labels in the send log, mapped to customer value classes.
VALUE_CLASS_LABELS = {
    "VIP客戶": "vip",
    "重要客戶": "key",
    "活躍客戶": "active",
    "一般客戶": "regular",
    "潛在新客": "prospect",
}
# Chinese localization for the review list and send log. Adds the review-only headers and a message per value class.
CHINESE_WORDING = Wording(
    headers={
        **{name: header for header, name in LEDGER_HEADERS.items()},
        "key_events": "GA4_關鍵事件數",
        "sessions": "GA4_工作階段",
        "order_count": "總訂單數",
        "message_type": "建議訊息類型",
    },
    value_labels={name: label for label, name in VALUE_CLASS_LABELS.items()},
    messages={
        "vip": "VIP關懷問候 + 專屬優惠",
        "key": "VIP關懷問候 + 專屬優惠",
        "active": "新品推薦 + 回購優惠",
        "regular": "產品推薦 + 滿額免運",
        "prospect": "品牌介紹 + 首購優惠碼",
    },
)
