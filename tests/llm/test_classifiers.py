"""Held-out accuracy of the trained classifiers, and license notices that were reworded by the tests."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.llm.labelled import held_out
from cardwatch.llm.licenses import TEMPLATES, align, scan_licenses
from cardwatch.llm.quality import train_quality, with_quality
from cardwatch.llm.queries import quality_scores, toxicity_scores
from cardwatch.llm.toxicity import Rules, ToxicityModel, Trie, train_toxicity, with_toxicity
from cardwatch.session import checkpoint_root
from cardwatch.sources.tables import read_table
from tests.llm.rows import documents, invented, odd_documents


def area_under_curve(answers, scores):
    order = np.argsort(np.argsort(scores, kind="stable")) + 1
    good = answers.sum()
    return (order[answers == 1].sum() - good * (good + 1) / 2) / (good * (len(answers) - good))


@pytest.mark.parametrize(("query", "label", "least"), [(quality_scores, "quality", 0.97), (toxicity_scores, "toxic", 0.9)])
def test_held_out_labels_are_predicted(spark, data_root, query, label, least):
    folder = os.path.join(data_root, "sf0.1")
    rows = query(spark, folder).join(read_table(spark, folder, "labels"), "doc_id").where("held_out").toPandas()
    assert area_under_curve(rows[label].to_numpy(), rows.score.to_numpy()) > least
    assert (rows.predicted == rows[label]).mean() > 0.95
    assert rows.score.between(0, 1).all()


def test_held_out_fold(spark):
    import zlib

    rows = spark.range(50).select("id", held_out(F.col("id"), 4, 2).alias("held_out")).collect()
    assert all(r.held_out == (zlib.crc32(str(r.id).encode()) % 4 == 2) for r in rows)


def test_classifiers_on_odd_rows(spark):
    checkpoint_root(spark)
    docs = odd_documents(spark).drop("score")
    labels = spark.createDataFrame([(5, 1, 0), (8, None, None), (9, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for scored in (with_quality(docs, train_quality(docs, labels)), with_toxicity(docs, train_toxicity(docs, labels)),
                   with_quality(docs, train_quality(docs, labels.limit(0))),
                   with_toxicity(docs, train_toxicity(docs, labels.limit(0)))):
        assert scored.where("score between 0 and 1").count() == docs.count()
    assert with_quality(documents(spark, []), train_quality(docs, labels)).isEmpty()


def test_misspelled_and_quoted_terms():
    trie = Trie({"villain": 6.0, "knav*": 1.0, "rogues": 2.0}, Rules())
    assert [trie.weight(word) for word in ("villain", "vilain", "villaim", "vxlaim", "knavery", "kna", "roguez")] == [6, 3, 3, 0, 1, 0, 0]
    model = ToxicityModel({"villain": 2.0}, Rules())
    said, quoted, reported = (model.found(text)[3] for text in (
        "you are a villain and a fool", 'the word "villain" is old', "she said villain to him"))
    assert said > quoted == reported > 0


def test_license_notices(spark):
    mit = TEMPLATES["MIT (text)"]
    texts = [invented(50, 1) + "\nReleased under the MIT License.\n" + invented(50, 2), "# " + mit.replace("\n", "\n# ").upper(),
             mit.replace("free of charge, ", "").replace("person", "user"), "the license of the software", None, ""]
    rows = {r.doc_id: {n.license: n for n in r.notices} for r in scan_licenses(documents(spark, texts)).collect()}
    assert [sorted(rows[i]) for i in range(6)] == [["MIT"], ["MIT (text)"], ["MIT (text)"], [], [], []]
    found = rows[0]["MIT"]
    assert texts[0][found.start:found.start + found.length] == "Released under the MIT License"
    assert rows[1]["MIT (text)"].coverage == 1 > rows[2]["MIT (text)"].coverage > 0.9
    assert scan_licenses(odd_documents(spark)).count() == odd_documents(spark).count()


def test_similar_licenses_are_told_apart(spark):
    gpl = "This work is licensed under the GNU General Public License, version "
    cases = {
        "Licensed under CC BY 4.0.": ["CC-BY-4.0"], "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "Licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0"], "Licensed under CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
        "Licensed under CC BY 3.0": ["CC-BY-3.0"], "Licensed under CC BY 2.0": [],
        "Licensed under CC-BY v4": ["CC-BY-4.0"], gpl + "3.": ["GPL-3.0"], gpl + "2.": ["GPL-2.0"],
        gpl + "2. 3 files follow": ["GPL-2.0"], gpl + "2 or later. 3 files follow": ["GPL-2.0"], gpl + "1": [],
        gpl + "2 or 3": ["GPL-3.0"], gpl.replace("GNU", "GNU Affero") + "3": ["AGPL-3.0"],
        gpl.replace("General ", "") + "3.0": ["GPL-3.0"], gpl.replace("GNU General", "Mozilla") + "3": [],
        "Licensed under the Apache Software License 2.0": ["Apache-2.0"],
        "Licensed under the Mozilla Public License, Version 2.0": ["MPL-2.0"], "Released under the BSD License": [],
        "Released under an MIT license": ["MIT"], "Released under the MIT-0 License": [],
    }
    rows = scan_licenses(documents(spark, [*cases])).collect()
    assert {text: [n.license for n in rows[i].notices] for i, text in enumerate(cases)} == cases
    versions = {"two": gpl + "2", "three": gpl + "3"}
    rows = scan_licenses(documents(spark, [gpl + "2", gpl + "3"]), versions).collect()
    assert [[n.license for n in r.notices] for r in rows] == [["two"], ["three"]]


def test_usual_headers_of_source_files(spark):
    gnu = """ * This {} is free software; you can redistribute it and/or
 * modify it under the terms of the GNU {} Public
 * License as published by the Free Software Foundation; either
 * version {} of the License, or (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY. See the GNU {} Public
 * License for more details."""
    cases = {
        gnu.format("program", "General", "3", "General"): ["GPL-3.0 (header)"],
        gnu.format("program", "General", "2", "General"): ["GPL-2.0 (header)"],
        gnu.format("library", "Lesser General", "2.1", "Lesser General"): ["LGPL-2.1 (header)"],
        gnu.format("program", "Affero General", "3", "Affero General"): ["AGPL-3.0 (header)"],
        """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at */""": ["MPL-2.0 (header)"],
        """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means.""": ["Unlicense (text)"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.":
            ["CC-BY-SA-4.0 (title)"],
        **{f"// SPDX-License-Identifier: {name}\n": [f"{name} (identifier)"] for name in (
            "MIT", "Apache-2.0", "BSD-3-Clause", "BSD-2-Clause", "LGPL-2.1", "GPL-2.0", "CC-BY-4.0", "CC-BY-NC-4.0")},
        "SPDX-License-Identifier: GPL-3.0-or-later": ["GPL-3.0 (identifier)"],
        "The general public may copy the program in version 3 of the library.": [],
    }
    rows = scan_licenses(documents(spark, [*cases])).collect()
    assert {text: [n.license for n in rows[i].notices] for i, text in enumerate(cases)} == cases
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_every_license_notice_is_found(spark):
    line, other = "Released under the MIT License", "Licensed under CC BY-NC 4.0"
    text = f"{line}. {line}. {invented(40, 1)} {other}. {invented(30, 2)}\n{line}\n{other}"
    found = scan_licenses(documents(spark, [text])).first().notices
    assert [n.license for n in found] == ["MIT"] * 3 + ["CC-BY-NC-4.0"] * 2
    assert [text[n.start:n.start + n.length] for n in found] == [line] * 3 + [other] * 2


def test_patience_alignment_is_in_order():
    text, template = "x the red fox saw the blue fox y".split(), "the red fox met the blue fox".split()
    pairs = align(text, template)
    assert [(text[i], template[j]) for i, j in pairs] == [(w, w) for w in "the red fox the blue fox".split()]
    assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
