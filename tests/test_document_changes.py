"""Edits of landed files, against line counts in plain Python."""

import re
from collections import Counter

from quarry.plans import files
from quarry.operators.document_changes import document_changes

BLANKS = "".join(map(chr, [*range(9, 14), *range(28, 33), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def expected(arrivals):
    versions = {}
    for path, time, length, content in arrivals:
        if length and path.rsplit("/", 1)[-1][:1] not in ("_", "."):
            versions.setdefault(path, {})[time] = max(bytes(content), versions.get(path, {}).get(time, b""))
    rows = set()
    for path, texts in versions.items():
        before = None
        for time in sorted(texts):
            lines = (line.strip(BLANKS) for line in re.split("[\r\n]", texts[time].decode("utf-8", "replace")))
            now = Counter(line for line in lines if line)
            if before is not None:
                rows |= {(path, time, line, "added", n) for line, n in (now - before).items()}
                rows |= {(path, time, line, "removed", n) for line, n in (before - now).items()}
            before = now
    return rows


def test_edits_of_the_given_files(spark, sf001):
    arrivals = [tuple(r) for r in files.read_file_arrivals(spark, sf001).collect()]
    got = [tuple(r) for r in files.document_changes(spark, sf001).collect()]
    assert set(got) == expected(arrivals) and len(got) == len(set(got)) > 0
