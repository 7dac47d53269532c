"""Tests for license detection on synthetic texts, and for banded versus full alignment."""

import random
import re

import numpy as np
import pytest

from caselake.llm import jobs
from caselake.llm.license_templates import TEMPLATES, LicenseTemplate
from caselake.llm.licenses import banded_alignment, scan_licenses
from tests.builders import count_rows
from tests.llm.samples import (
    generate_text,
    load_sample_texts,
    make_documents_df,
    add_conflicting_columns,
)

DISCLAIMERS = {
    "MIT": """the software is provided "as is", without warranty of any kind, express or implied,
    including but not limited to the warranties of merchantability, fitness for a particular purpose
    and noninfringement. in no event shall the authors or copyright holders be liable for any claim,
    damages or other liability, whether in an action of contract, tort or otherwise, arising from,
    out of or in connection with the software or the use or other dealings in the software""",
    "BSD": """this software is provided by the copyright holders and contributors "as is" and any
    express or implied warranties, including, but not limited to, the implied warranties of
    merchantability and fitness for a particular purpose are disclaimed. in no event shall the
    copyright holder or contributors be liable for any direct, indirect, incidental, special,
    exemplary, or consequential damages (including, but not limited to, procurement of substitute
    goods or services; loss of use, data, or profits; or business interruption) however caused and
    on any theory of liability, whether in contract, strict liability, or tort (including negligence
    or otherwise) arising in any way out of the use of this software, even if advised of the
    possibility of such damage""",
    "ISC": """the software is provided "as is" and the author disclaims all warranties with regard
    to this software including all implied warranties of merchantability and fitness. in no event
    shall the author be liable for any special, direct, indirect, or consequential damages or any
    damages whatsoever resulting from loss of use, data or profits, whether in an action of
    contract, negligence or other tortious action, arising out of or in connection with the use or
    performance of this software""",
}


def render_template(template):
    return re.sub("[{}]", "", template.text)


def get_license_text(license_id):
    return next(render_template(t) for t in TEMPLATES if t.license_id == license_id)


def scan_texts(spark, texts, **kwargs):
    rows = (
        scan_licenses(make_documents_df(spark, texts), **kwargs)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [
            (match.license_id, match.coverage, row.text[match.start : match.end])
            for match in row.licenses
        ]
        for row in rows
    ]


def compute_full_alignment_score(template, text):
    prev_row, best_score = [0] * (len(text) + 1), 0
    for template_word in template:
        row = [0]
        for j, text_word in enumerate(text):
            match_score = 2 if template_word == text_word else -1
            row.append(
                max(0, prev_row[j] + match_score, prev_row[j + 1] - 1, row[-1] - 1)
            )
        prev_row, best_score = row, max(best_score, *row)
    return best_score


def test_wide_band_finds_optimal_alignment():
    rng = np.random.default_rng(0)
    for _ in range(200):
        template, text = (rng.integers(1, 5, rng.integers(1, 25)) for _ in range(2))
        alignment = banded_alignment(template, text, 0, 25)
        assert alignment.score == compute_full_alignment_score(template, text)
        assert (template[alignment.in_template] == text[alignment.in_text]).all()
        assert (np.diff(alignment.in_text) > 0).all() and (
            np.diff(alignment.in_template) > 0
        ).all()


def test_detects_every_template_with_correct_id_and_span(spark):
    texts = [
        f"{generate_text(1, 50, 'de')}\n{render_template(t)}\n{generate_text(2, 50)}"
        for t in TEMPLATES
    ]
    expected = [
        [(t.license_id, 1.0, render_template(t).rstrip("."))] for t in TEMPLATES
    ]
    assert scan_texts(spark, texts) == expected


@pytest.mark.parametrize("name", ["MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC"])
def test_full_license_span_includes_disclaimer(spark, name):
    full_text = f"{get_license_text(name)}\n\n{DISCLAIMERS[name[:3]]}"
    truncated = full_text.rsplit(maxsplit=20)[0]
    matches, [(truncated_name, coverage, span)] = scan_texts(
        spark, [f"{full_text}.\n{generate_text(2, 50)}", truncated]
    )
    assert matches == [(name, 1.0, full_text)]
    assert (truncated_name, span) == (
        name,
        truncated.rstrip(")"),
    ) and 0.8 < coverage < 0.95


def test_missing_clause_prevents_match_despite_disclaimer(spark):
    no_clause = get_license_text("ISC").split("provided that")[0] + DISCLAIMERS["ISC"]
    one_clause = get_license_text("BSD-2-Clause").split("2.")[0] + DISCLAIMERS["BSD"]
    assert scan_texts(spark, [no_clause, one_clause, *DISCLAIMERS.values()]) == [[]] * 5


def test_detects_edited_and_reformatted_text_with_partial_coverage(spark):
    words = render_template(TEMPLATES[0]).upper().replace('"', "”").split()
    for i in random.Random(0).sample(range(3, len(words) - 3), 8):
        words[i] = "changed twice"
    [[(name, coverage, _)], fragment_matches] = scan_texts(
        spark, ["\n# ".join(words), " ".join(words[:30])]
    )
    assert name == "MIT" and 0.88 < coverage < 0.92 and fragment_matches == []


def test_ignores_near_misses_and_reports_every_occurrence(spark):
    texts = ["Released under the Frob License.", "all rights", "reserved"]
    long_text = generate_text(3, 200_000)
    texts.append(
        "All rights reserved. " * 30 + f"{long_text} Released under the MIT License"
    )
    *near_miss_results, matches = scan_texts(spark, texts)
    assert near_miss_results == [[], [], []]
    assert [name for name, *_ in matches] == ["LicenseRef-all-rights-reserved"] * 30 + [
        "MIT"
    ]


def test_handles_edge_case_rows_and_custom_templates(spark):
    rows = [(1, None), (2, ""), *[(None, "Für alle frei nutzbar!")] * 2]
    custom_templates = [
        LicenseTemplate("Frei", "permissive", "für alle {frei} nutzbar")
    ]
    result = scan_licenses(
        add_conflicting_columns(make_documents_df(spark, rows)), custom_templates
    )
    match_counts = result.selectExpr("doc_id", "size(licenses)")
    assert count_rows(match_counts) == {(1, 0): 1, (2, 0): 1, (None, 1): 2}
    assert scan_texts(spark, []) == [] and scan_texts(
        spark, ["no templates at all"], templates=[]
    ) == [[]]
    with pytest.raises(ValueError, match="under 3 words"):
        scan_texts(
            spark, [], templates=[LicenseTemplate("Short", "permissive", "two words")]
        )


def test_job_detects_notices_in_sample_corpus(spark, sample_dir):
    notices = {
        "MIT": "under the MIT License",
        "GPL-3.0": "General Public License, version 3",
    }
    notices |= {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0",
    }
    texts = load_sample_texts(spark, sample_dir)
    actual = set(
        count_rows(jobs.license_matches(spark, sample_dir), "doc_id", "license_id")
    )
    assert {doc_id for doc_id, _ in actual} == set(texts)
    expected = {
        (doc_id, name)
        for doc_id in texts
        for name in notices
        if notices[name] in texts[doc_id]
    }
    assert expected and expected == {match for match in actual if match[1] in notices}
