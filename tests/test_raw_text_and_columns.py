"""Scripts of messages and the description of columns, against plain Python and DuckDB."""

import unicodedata
from collections import Counter

import pyarrow.parquet as pq
from mercata.plans.text_prep import SCRIPTS, message_language_mix


def _script(letter: str) -> str:
    first = unicodedata.name(letter, "").split(" ")[0].capitalize()
    return {"Cjk": "Han", "Feminine": "Latin", "Masculine": "Latin"}.get(first, first if first in SCRIPTS else "Other")


def test_language_mix_matches_character_names(spark, odd_dir):
    messages, lost, letters = Counter(), Counter(), Counter()
    for table in ("messages", "foreign_messages"):
        for row in pq.read_table(f"{odd_dir}/{table}.parquet", columns=["channel", "text"]).to_pylist():
            found = [c for c in row["text"] or "" if unicodedata.category(c)[0] == "L"]
            counts = Counter(map(_script, found))
            key = row["channel"], max((*SCRIPTS, "Other"), key=lambda s: counts[s]) if found else "None"
            messages[key] += 1
            letters[key] += len(found)
            lost[key] += sum(not c.isascii() for c in found)
    got = {(r.channel, r.script): r for r in message_language_mix(spark, odd_dir).collect()}
    assert {k: r.n_messages for k, r in got.items()} == messages
    for k, r in got.items():
        assert (r.lost_share is None) == (letters[k] == 0)
        assert r.lost_share is None or abs(r.lost_share - lost[k] / letters[k]) < 1e-9
        assert abs(r.share - messages[k] / sum(n for (c, _), n in messages.items() if c == k[0])) < 1e-9
