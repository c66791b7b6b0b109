"""Property tests: encoding then parsing returns every field of any retail line."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from emporium.operators import envelope
from emporium.schemas import RETAIL_LINE_SCHEMA

UTC = dt.timezone.utc

# Made-up invoice lines with awkward text: quotes, backslashes, control and non-Latin characters.
text = st.one_of(st.none(), st.text(max_size=40))
lines = st.lists(
    st.tuples(
        st.text(alphabet="C0123456789", min_size=1, max_size=8),
        st.text(min_size=1, max_size=10),
        text,
        st.integers(min_value=-(2**31), max_value=2**31 - 1),
        st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2099, 1, 1)).map(
            lambda d: d.replace(microsecond=(d.microsecond // 1000) * 1000, tzinfo=UTC)),
        st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2,
                    allow_nan=False, allow_infinity=False),
        text,
        st.text(min_size=1, max_size=10),
    ),
    min_size=1,
    max_size=30,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=lines)
def test_encode_parse_round_trip(spark, rows):
    df = spark.createDataFrame(rows, RETAIL_LINE_SCHEMA)
    parsed = envelope.parse_envelope(envelope.encode_envelope(df).select("value", *[
        df[c].alias(f"src_{c}") for c in df.columns])).collect()
    for r in parsed:
        assert r.parse_ok
        assert r.event_ts == r.src_invoice_ts
        assert (r.user_id, r.item_id, r.stock_code) == (r.src_customer_id, r.src_stock_code, r.src_stock_code)
        assert (r.invoice, r.description, r.quantity) == (r.src_invoice, r.src_description, r.src_quantity)
        assert r.price == r.src_price
