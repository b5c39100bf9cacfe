import re

from corpus_rows import no_documents, odd_documents, stored_documents
from tradelake.llm.licenses import PHRASES, TEMPLATES, LicenseScanner, compile_templates, find_licenses, run_license_scan
from tradelake.llm.text import plain_words


def labels(text, templates=TEMPLATES, phrases=PHRASES):
    found = LicenseScanner(compile_templates(templates, phrases)).places(plain_words(text.encode()))
    return sorted((a.label, first, end) for a, first, end in found)


def test_phrases_equal_a_comparison_at_every_word(spark):
    docs = stored_documents(spark).select("doc_id", "text").union(odd_documents(spark).select("doc_id", "text")).collect()
    places = find_licenses(spark.createDataFrame(list(enumerate(r.text for r in docs)), "doc_id bigint, text string")).collect()
    total = 0
    for r in places:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), docs[r.doc_id].text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        expected = sorted(
            (i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()
        )
        assert r.n_words == len(words) and sorted((p.first, p.label) for p in r.places if p.phrase) == expected
        total += len(expected)
    assert total


def test_optional_and_replaceable_regions():
    one = {"t": ["grant to <<var 2>> the right<<opt>>, free of charge<<opt>> forever<<end>>,<<end>> to copy"]}
    accepts = lambda text: bool(labels(text, one, {}))
    assert accepts("We GRANT to the right to copy") and accepts("grant to any person the right, free of charge, to copy it")
    assert accepts("grant to you the right free of charge forever to copy")
    assert not accepts("grant to any other person the right to copy") and not accepts("grant to you the right forever to copy")
    assert not accepts("grant to you the right free to copy") and not accepts("grant to you the right to") and not accepts("")


def test_license_notices():
    assert labels("Licensed under the Apache License, Version 2.0.") == [("apache", 3, 5), ("apache-2.0", 0, 8)]
    assert [x[0] for x in labels("Licensed under CC BY-NC 4.0.")] == ["cc-by", "cc-by-nc-4.0"]
    mit = TEMPLATES["mit-text"][0].replace("<<var 6>>", "this program").replace("<<opt>>", "").replace("<<end>>", "")
    assert [x[0] for x in labels(mit)] == ["mit-text"]
    assert labels(mit.replace("without restriction", "with restrictions")) == []


def test_full_texts_run_to_their_end():
    for label in ("mit-text", "isc-text", "bsd-text", "bsd-advertising-text"):
        text = re.sub(r"<<var \d+>>", "the authors", TEMPLATES[label][0])
        whole = re.sub(r"<<(opt|end)>>", "", text.split("<<opt>><<opt>> 3.<<end>> The name")[0].split("<<opt>><<opt>> 4.<<end>> The name")[0])
        if label.startswith("bsd"):
            whole += text[text.index(" THIS SOFTWARE IS PROVIDED") :]
        assert [x[0] for x in labels(whole)] == [label]
        assert labels(whole.replace("IN NO EVENT SHALL", "IN SOME EVENTS SHALL")) == []
        assert labels(whole.rsplit(" ", 1)[0]) == []
    mit = re.sub(r"<<.*?>>", "", TEMPLATES["mit-text"][0].replace("<<var 6>>", "this program"))
    added = mit.replace("THE SOFTWARE IS PROVIDED", "The Software shall be used for Good, not Evil. THE SOFTWARE IS PROVIDED")
    assert labels(mit) and added != mit and labels(added) == []


def test_odd_and_missing_rows(spark):
    assert find_licenses(odd_documents(spark)).count() == odd_documents(spark).count()
    assert find_licenses(no_documents(spark)).count() == 0


def test_report_columns(spark, scratch):
    odd_documents(spark).select("doc_id", "text").write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in run_license_scan(spark, scratch).collect()}
    both = rows[12]
    assert (both.n_base, both.first_word, both.last_word, both.base_labels, both.score) == (2, 3, 5, "gpl,mit", 1.0)
    assert both.labels == "gpl,gpl-3.0,mit,mit-notice"
    assert (rows[0].n_words, rows[0].n_base, rows[0].first_word, rows[0].base_labels, rows[0].score) == (0, 0, None, "", 0.0)
