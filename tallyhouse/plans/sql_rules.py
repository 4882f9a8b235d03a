"""SQL fragments of the declared feed rules and the stored watermark, shared by the
oracle statements of the jobs (standard SQL over tables registered as views)."""

from tallyhouse.schema import MERCHANT_MAX_LENGTH, MERCHANT_REQUIRED, PAYMENT_MAX_LENGTH, PAYMENT_REQUIRED


def _valid(required, max_length) -> str:
    parts = [f"{c} IS NOT NULL" for c in required]
    parts += [f"coalesce(length({c}) <= {n}, true)" for c, n in max_length.items()]
    return " AND ".join(parts)


def _reasons(required, max_length) -> str:
    items = [f"CASE WHEN {c} IS NULL THEN '{c}_not_null' END" for c in required]
    items += [f"CASE WHEN length({c}) > {n} THEN '{c}_max_length' END" for c, n in max_length.items()]
    return f"list_sort(list_filter([{', '.join(items)}], lambda x: x IS NOT NULL))"


VALID_PAYMENT = _valid(PAYMENT_REQUIRED, PAYMENT_MAX_LENGTH)
VALID_SNAPSHOT = _valid(MERCHANT_REQUIRED, MERCHANT_MAX_LENGTH)
PAYMENT_REASONS = _reasons(PAYMENT_REQUIRED, PAYMENT_MAX_LENGTH)
SNAPSHOT_REASONS = _reasons(MERCHANT_REQUIRED, MERCHANT_MAX_LENGTH)

WATERMARK = "(SELECT CAST(max(to_ts) AS DATE) FROM load_control WHERE table_name = 'merchants.payments')"
TOUCHED = (
    f"(SELECT DISTINCT payment_date FROM payment_records WHERE ingestion_date > {WATERMARK} "
    "AND payment_date IS NOT NULL)"
)
VALID_RESTAGED = f"(SELECT DISTINCT * FROM payment_records WHERE payment_date IN {TOUCHED} AND {VALID_PAYMENT})"
ATTRS = "merchant_name, address, phone_number, email"
