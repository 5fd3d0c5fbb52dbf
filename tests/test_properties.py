"""Properties of the visit parse on generated messages."""

from __future__ import annotations

from xml.sax.saxutils import escape

import brute_force as bf
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from visitflow.operators.visits import parsed_visit_details

TEXT = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs", "Cc", "Cn", "Co")), max_size=12)
INTEGERS = st.one_of(
    st.integers(-(2**33), 2**33).map(str),
    st.sampled_from([" 7 ", "+9", "1.5", "", "n/a", "٣", "२४", "-0", "+", "2147483648"]),
)
URL = st.builds(
    lambda host, query, frag: f"https://{host}.example/p" + (f"?{query}" if query else "") + (f"#{frag}" if frag else ""),
    st.from_regex(r"[a-z]{1,6}", fullmatch=True),
    st.from_regex(r"[a-z=&]{0,8}", fullmatch=True),
    st.from_regex(r"[a-z?]{0,4}", fullmatch=True),
)


def leaf(tag: str, value: str, cdata: bool = False) -> str:
    body = f"<![CDATA[{value}]]>" if cdata and "]]>" not in value else escape(value)
    return f"<{tag}>{body}</{tag}>"


@st.composite
def visits(draw) -> str:
    parts = []
    for tag, values in (("idVisit", TEXT), ("serverDate", TEXT), ("countryCode", TEXT), ("deviceType", TEXT),
                        ("visitServerHour", INTEGERS), ("visitLocalHour", INTEGERS), ("visitDuration", INTEGERS),
                        ("idSite", INTEGERS), ("visitorId", TEXT)):
        for value in draw(st.lists(values, max_size=2)):
            parts.append(leaf(tag, value))
    for _ in range(draw(st.integers(0, 2))):
        rows = []
        for _ in range(draw(st.integers(0, 3))):
            urls = draw(st.lists(URL, max_size=2))
            kind = draw(st.sampled_from(["", "action", "outlink"]))
            row = "".join(leaf("url", u, cdata=draw(st.booleans())) for u in urls) + (leaf("type", kind) if kind else "")
            rows.append(f"<row>{row}</row>")
        parts.append(f"<actionDetails>{''.join(rows)}</actionDetails>")
    order = draw(st.permutations(parts))
    return "<row>" + "".join(order) + "</row>"


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(visits(), min_size=1, max_size=25))
def test_generated_visits_parse_like_brute_force(spark, messages):
    df = spark.createDataFrame([(i, m) for i, m in enumerate(messages)], "offset long, value string")
    got = {r["offset"]: r.asDict() for r in parsed_visit_details(df, keep=("offset",)).drop("actions").collect()}
    for i, message in enumerate(messages):
        want = bf.parse_visit(message)
        row = got[i]
        assert row["nbUrl"] == len(row["urls"]) == len(row["actionTypes"])
        assert all(v is not None for v in row.values())
        assert all("?" not in u for u in row["urls"])
        want.pop("fullUrls")
        for field, value in want.items():
            assert (list(row[field]) if isinstance(value, list) else row[field]) == value, (message, field)
