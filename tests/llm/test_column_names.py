from loadbay.llm.encoders import tokenizer_path
from loadbay.llm.lattice import load_vocabulary
from loadbay.llm.queries import PIECE_MODEL
from loadbay.llm.secret_scan import find_candidates
from loadbay.llm.segmentation import segment_documents
from loadbay.llm.sharding import assign_shards, build_uniform_tree
from tests.llm.support import documents

EDGE_CASE_COLUMN_NAMES = ("a.b", "back`tick", "two words", "row", "pos", "col", "key")


def test_preserves_extra_columns_with_edge_case_names(spark):
    # The password is synthetic test data.
    docs = documents(
        spark,
        ["password = opensesame"],
        **{name: name for name in EDGE_CASE_COLUMN_NAMES}
    )
    for result_df in (
        find_candidates(docs),
        segment_documents(docs, load_vocabulary(tokenizer_path(PIECE_MODEL)), 1),
        assign_shards(docs, build_uniform_tree(4, 2, 2)),
    ):
        (row,) = result_df.collect()
        assert (
            tuple(row[name] for name in EDGE_CASE_COLUMN_NAMES)
            == EDGE_CASE_COLUMN_NAMES
        )
