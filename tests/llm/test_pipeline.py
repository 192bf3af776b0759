"""The corpus pipeline against its single operators, on documents with nulls, repeated rows and repeated keys."""

import os
from collections import defaultdict

from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm import line_dedup, quality_classifier, secret_scan, simhash
from tessera.llm.common import documents


def test_stages_keep_what_their_operators_keep(spark, odd):
    docs = documents(spark, odd)
    good = quality_classifier.keep_good(docs).cache()
    assert good.columns == docs.columns and 0 < good.count() < docs.count()
    texts = line_dedup.drop_repeated_lines(good).cache()
    single = simhash.drop_near_duplicates(texts).cache()
    want = {r.doc_id: r.text or "" for r in secret_scan.mask_secrets(single).collect()}
    assert texts.count() == good.count() and 0 < len(want) < texts.count()

    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode
    ids = defaultdict(bytes)
    for piece in sorted(corpus_pipeline.run(spark, odd).collect(), key=lambda p: (p.doc_id, p.start)):
        ids[piece.doc_id] += piece.ids
    assert ids.keys() == want.keys()
    for doc_id in list(want)[:200]:
        assert len(ids[doc_id]) == 4 * len(encode(want[doc_id], add_special_tokens=False).ids) + 4


def test_counts_follow_the_texts(spark, odd):
    rows = corpus_pipeline.lines(spark, documents(spark, odd).where("text is not null"), odd)
    assert rows.where("n_chars != char_length(text)").count() == 0
