"""Documents are parsed once and a few at a time, however many a batch holds."""
import pandas as pd

from feedforge.sources.payloads import PART_DOCUMENTS, parts
from feedforge.sources.xml_elements import xml_elements


def test_batches_are_cut_into_few_documents():
    batch = pd.Series([f"<a>{i}</a>" for i in range(2 * PART_DOCUMENTS + 1)])
    cut = list(parts(iter([batch, batch[:0]])))
    assert [len(part) for part in cut] == [PART_DOCUMENTS, PART_DOCUMENTS, 1]
    assert pd.concat(cut).equals(batch)


def test_xml_documents_are_parsed_once(spark):
    documents = [(f"p{i}", "s", f"<r><e><v>{i}</v></e><e/></r>".encode() if i % 7 else b"<r") for i in range(3 * PART_DOCUMENTS)]
    rows, rejects = xml_elements(spark.createDataFrame(documents, "payload_id string, source_id string, content binary"), ("e",))
    assert rows._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    found = {(r.payload_id, r.pos): [tuple(v) for v in r["values"]] for r in rows.collect()}
    good = [i for i in range(3 * PART_DOCUMENTS) if i % 7]
    assert found == {(f"p{i}", 0): [("v", str(i))] for i in good} | {(f"p{i}", 1): [] for i in good}
    assert rejects.count() == len(documents) - len(good)
