"""Properties that hold for any input: unique silver ids, gold sums, slugs, split independence."""

import json
from collections import Counter

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from brewlake.operators import aggregates as agg
from brewlake.plans.silver import silver_transform
from brewlake.sources.bronze import scan_bronze_json
from tests.rows import lines

text = st.one_of(st.none(), st.sampled_from(["", " ", "\t", "a", "A", " a ", "New  York", "São", "x ", "01", "a/b"]))
record = st.fixed_dictionaries({"id": st.one_of(st.none(), st.sampled_from(["1", "2", "a", "A", " "])),
                                "city": text, "state": text, "state_province": text, "country": text, "brewery_type": text})
# Generated records, mixed with made-up broken lines.
payload = st.one_of(record.map(json.dumps), st.sampled_from(["", "{bad", "null", "[1]"]))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck), phases=[Phase.explicit, Phase.generate])
@given(st.lists(payload, min_size=1, max_size=25))
def test_silver_and_gold_invariants(spark, payloads):
    df = lines(spark, payloads)
    silver = silver_transform(scan_bronze_json(df))
    rows = silver.collect()
    keys = [(r.run_id, r.id) for r in rows]
    assert len(keys) == len(set(keys))
    assert all(r[c] and not any(ch in r[c] for ch in " \t\n\x0b\f\r") for r in rows
               for c in ("city_partition", "state_partition", "country_partition"))
    gold = agg.gold_counts(silver).collect()
    assert sum(g.brewery_count for g in gold) == len(rows)
    split = silver_transform(scan_bronze_json(df.repartition(7))).collect()
    assert Counter(map(tuple, split)) == Counter(map(tuple, rows))
