"""The word-count job end to end over text files written by the test."""

import os
from collections import Counter

import pytest
import regex

from linewise.plans import wordcount as job
from linewise.session import fresh_dir

WORD = regex.compile(r"[\p{L}\p{N}_']+")

# Made-up file contents for the test: CRLF and LF endings, a leading BOM,
# a lone CR inside a line, blank lines, no final newline.
FILES = {
    "a.txt": "The cat\r\nsat on THE mat\r\n\r\n",
    "b.txt": "\ufeffcat's tail\nwhere\rthe dog\n",
    "sub/c.txt": "dog DOG Dog",
    "skip.log": "not read by the glob",
}


def _write(root, files):
    for name, text in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(text)


def _lines(text):
    text = text.removeprefix("\ufeff")
    parts = text.split("\n")
    if parts and parts[-1] == "":
        parts = parts[:-1]
    return [p[:-1] if p.endswith("\r") else p for p in parts]


def _brute(names, fold=True):
    c = Counter()
    for name in names:
        for line in _lines(FILES[name]):
            for w in WORD.findall(line):
                c[w.lower() if fold else w] += 1
    return c


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


@pytest.fixture()
def inputs(spark):
    root = _local(fresh_dir(spark, "job-input"))
    _write(root, FILES)
    return root


def _counts(spark, out, layout=job.Layout()):
    return {r["word"]: r["n"] for r in job.read_counts(spark, out, layout).collect()}


def test_plain_cased_and_folded(spark, inputs):
    out = _local(fresh_dir(spark, "job-out"))
    job.main(["--input", f"{inputs}/*.txt", "--output", out])
    assert _counts(spark, out) == dict(_brute(["a.txt", "b.txt"]))
    # An existing output is refused, and left as it was, unless --overwrite is given.
    with pytest.raises(Exception, match="already exists"):
        job.main(["--input", f"{inputs}/*.txt", "--output", out, "--cased"])
    assert _counts(spark, out) == dict(_brute(["a.txt", "b.txt"]))
    job.main(["--input", f"{inputs}/*.txt", "--output", out, "--cased", "--overwrite"])
    assert _counts(spark, out) == dict(_brute(["a.txt", "b.txt"], fold=False))


def test_rerun_replaces_output(spark, inputs):
    out = _local(fresh_dir(spark, "job-out"))
    job.wordcount(spark, inputs, out, recursive=True)
    everything = _brute(["a.txt", "b.txt", "sub/c.txt"])
    everything += Counter(w.lower() for w in WORD.findall(FILES["skip.log"]))
    assert _counts(spark, out) == dict(everything)
    job.wordcount(spark, f"{inputs}/sub/*.txt", out, overwrite=True)
    assert _counts(spark, out) == dict(_brute(["sub/c.txt"]))


@pytest.mark.parametrize("kind", [job.FOOTER, job.HEADER_FOOTER])
def test_framed_layouts(spark, inputs, kind):
    layout = job.Layout(kind, header="word counts", signature="sig")
    out = _local(fresh_dir(spark, "job-out"))
    job.wordcount(spark, f"{inputs}/*.txt", out, layout=layout)
    assert _counts(spark, out, layout) == dict(_brute(["a.txt", "b.txt"]))
    head, foot = layout.frame()
    texts = [r[0] for r in spark.read.text(out, wholetext=True).collect()]
    assert texts and all(t.startswith("".join(h + "\n" for h in head)) for t in texts)
    assert all(t.endswith("\n".join(foot) + "\n") for t in texts)

    empty = _local(fresh_dir(spark, "job-empty"))
    os.makedirs(empty)
    _write(empty, {"blank.txt": "\n\n"})
    job.wordcount(spark, f"{empty}/*.txt", out, layout=layout, overwrite=True)
    assert [r[0] for r in spark.read.text(out, wholetext=True).collect()] == \
        ["".join(line + "\n" for line in [*head, *foot])]


def test_sidecar_and_shipped_file(spark, inputs):
    out = _local(fresh_dir(spark, "job-out"))
    shipped = os.path.join(inputs, "shipped.bin")
    with open(shipped, "wb") as f:
        f.write(b"made-up content that must not appear anywhere")
    layout = job.Layout(job.SIDECAR, header="word counts", signature="sig", shipped_file=shipped)
    job.wordcount(spark, f"{inputs}/*.txt", out, layout=layout)
    assert _counts(spark, out) == dict(_brute(["a.txt", "b.txt"]))
    assert [r[0] for r in spark.read.text(out + ".meta").collect()] == \
        ["word counts", "thanks for reading,", "sig"]

    missing = job.Layout(job.SIDECAR, header="h", signature="s",
                         shipped_file=os.path.join(inputs, "missing.bin"))
    with pytest.raises(Exception):
        job.wordcount(spark, f"{inputs}/*.txt", _local(fresh_dir(spark, "job-out")), layout=missing)


def test_empty_file_and_invalid_utf8(spark, inputs):
    import os

    odd = os.path.join(inputs, "odd")
    os.makedirs(odd)
    open(os.path.join(odd, "empty.txt"), "wb").close()
    # Made-up bytes for the test: two bytes that are not valid UTF-8 between words.
    with open(os.path.join(odd, "bad.txt"), "wb") as f:
        f.write(b"ok \xff\xfe word\nok\n")
    out = _local(fresh_dir(spark, "job-out"))
    job.wordcount(spark, f"{odd}/*.txt", out)
    assert _counts(spark, out) == {"ok": 2, "word": 1}


def test_output_is_required(spark, inputs):
    with pytest.raises(ValueError):
        job.wordcount(spark, f"{inputs}/*.txt", "")
