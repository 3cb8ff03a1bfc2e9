"""Run a single corpus preparation step from the command line, reading and writing Parquet."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelfspark.errors import SettingError, ShelfsparkError
from shelfspark.llm import model_files, pieces
from shelfspark.llm.boosting import Forest
from shelfspark.llm.exact import drop_exact_duplicates, exact_duplicates
from shelfspark.llm.extraction import TokenWeights, extract_main_text, fit_token_weights
from shelfspark.llm.language import LanguageModel, fit_language_model, identify_language
from shelfspark.llm.lattice import embedding_duplicates
from shelfspark.llm.license_templates import TEMPLATES
from shelfspark.llm.licenses import index_templates, read_templates, scan_licenses
from shelfspark.llm.line_batches import drop_lines_of_batch
from shelfspark.llm.lines import drop_repeated_lines
from shelfspark.llm.manifest_versions import compare_manifests, update_manifest
from shelfspark.llm.merkle import (
    build_manifest,
    build_manifest_from_leaves,
    verify_rows,
)
from shelfspark.llm.minhash import drop_near_duplicates
from shelfspark.llm.mixing import PASS, mix_sources
from shelfspark.llm.model_files import Model
from shelfspark.llm.negatives import mine_hard_negatives
from shelfspark.llm.quality import fit_quality_model, score_quality
from shelfspark.llm.substrings import remove_repeated_passages
from shelfspark.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per step. Omitted options use the operator's defaults."""
    parser = argparse.ArgumentParser(
        prog="python -m shelfspark.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="step")

    def add_step(
        name: str, step: Callable[..., DataFrame], *required: str, **optional: type
    ) -> None:
        subparser = subparsers.add_parser(
            name,
            help=step.__doc__.splitlines()[0],
            description=step.__doc__,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(step=step)
        for setting, arg_type in (
            dict.fromkeys(("input", "out", *required), str) | optional
        ).items():
            flag = f"--{setting.replace('_', '-')}"
            subparser.add_argument(
                flag, type=arg_type, required=setting not in optional
            )

    model_options = {"model": str, "save_model": str}
    add_step(
        "extract",
        _extract,
        label=str,
        sample_pages=int,
        practice_pages=int,
        **model_options,
    )
    add_step(
        "language", _identify_language, labelled=str, tolerance=float, **model_options
    )
    add_step(
        "quality",
        _score_quality,
        labels=str,
        label=str,
        sample_rows=int,
        **model_options,
    )
    add_step("exact", drop_exact_duplicates, keep=str)
    add_step("exact-groups", exact_duplicates, keep=str)
    add_step("lines", drop_repeated_lines, min_chars=int, min_docs=int)
    add_step(
        "lines-of-batch",
        drop_lines_of_batch,
        "folder",
        "batch",
        min_chars=int,
        min_docs=int,
    )
    add_step("passages", remove_repeated_passages, window_words=int)
    add_step("near", drop_near_duplicates, shingle_words=int, threshold=float)
    add_step(
        "embeddings", embedding_duplicates, threshold=float, within=str, recall=float
    )
    add_step("mix", _mix, "weights", share=float, max_epochs=int, seed=int)
    add_step("encode", _encode, model=str, dropout=float, seed=int)
    add_step("decode", _decode, model=str)
    add_step("manifest", _build_manifest, fields=str.split, arity=int)
    add_step(
        "manifest-update",
        _update_manifest,
        "manifest",
        removed=str,
        fields=str.split,
        arity=int,
    )
    add_step("manifest-diff", _compare_manifests, "manifest")
    add_step("verify", _verify, "manifest", fields=str.split, root=str, arity=int)
    add_step("licenses", _scan_licenses, templates=str, min_score=float)
    add_step("negatives", _mine_negatives, "anchors", positives=int, negatives=int)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Apply a step to ``--input`` and write the result to ``--out``, which must not exist.

    Exits with status 2 on invalid arguments or a ``ShelfsparkError``.
    """
    parser = build_parser()
    settings = vars(parser.parse_args(argv))
    step, input_path, output_path = (
        settings.pop(name) for name in ("step", "input", "out")
    )
    try:
        step(
            (spark or build_session()).read.parquet(input_path), **settings
        ).write.parquet(output_path)
    except ShelfsparkError as error:
        parser.error(str(error))


def _extract(
    pages: DataFrame,
    model: str | None = None,
    save_model: str | None = None,
    **settings: int,
) -> DataFrame:
    """Extract each page's main text using a saved model or one trained on labelled pages."""
    weights = _load_or_fit_model(
        TokenWeights, model, save_model, lambda: fit_token_weights(pages, **settings)
    )
    return extract_main_text(pages, weights)


def _identify_language(
    docs: DataFrame,
    labelled: str | None = None,
    model: str | None = None,
    save_model: str | None = None,
    **settings: float,
) -> DataFrame:
    """Identify each document's language using a saved model or one trained on (lang, text) rows."""

    def fit() -> LanguageModel:
        return fit_language_model(_read_examples(labelled))

    return identify_language(
        docs, _load_or_fit_model(LanguageModel, model, save_model, fit), **settings
    )


def _score_quality(
    docs: DataFrame,
    labels: str | None = None,
    model: str | None = None,
    save_model: str | None = None,
    **settings: str | int,
) -> DataFrame:
    """Score each document's quality using a saved model or one trained on a labelled subset."""

    def fit() -> Forest:
        return fit_quality_model(docs, _read_examples(labels), **settings)

    return score_quality(docs, _load_or_fit_model(Forest, model, save_model, fit))


def _load_or_fit_model(
    model_cls: type[Model],
    load_path: str | None,
    save_path: str | None,
    fit: Callable[[], Model],
) -> Model:
    """Load the model from ``load_path`` if set, or fit one. Save it to ``save_path`` if set."""
    spark = SparkSession.active()
    model = model_files.load_model(spark, model_cls, load_path) if load_path else fit()
    if save_path:
        model_files.save_model(spark, model, save_path)
    return model


def _read_examples(path: str | None) -> DataFrame:
    if path is None:
        raise SettingError("name a stored --model, or a table to learn from")
    return SparkSession.active().read.parquet(path)


def _mix(docs: DataFrame, weights: str, **settings: float) -> DataFrame:
    """Interleave documents according to a table of (source, weight) rows."""
    return mix_sources(
        docs, docs.sparkSession.read.parquet(weights), **settings
    ).arrange(docs)


def _encode(docs: DataFrame, model: str | None = None, **settings: float) -> DataFrame:
    """Replace text with SentencePiece token IDs, tokenizing each epoch of a mix separately."""
    key_cols = [name for name in ("doc_id", PASS) if name in docs.columns]
    return pieces.encode(
        docs, pieces.load_vocabulary(model), keys=key_cols, **settings
    ).drop("text")


def _decode(rows: DataFrame, model: str | None = None) -> DataFrame:
    """Replace each row's SentencePiece token IDs with the decoded text."""
    return pieces.decode(rows, pieces.load_vocabulary(model)).drop("ids")


def _build_manifest(docs: DataFrame, **settings: int | list[str]) -> DataFrame:
    """Build a Merkle tree and return each row's inclusion proof.

    Pass the columns to hash as a single space-separated ``--fields`` argument.
    """
    return build_manifest(docs, **settings).proofs()


def _update_manifest(
    changed: DataFrame,
    manifest: str,
    removed: str | None = None,
    **settings: int | list[str],
) -> DataFrame:
    """Return updated proofs for a saved manifest after applying upserts and deletes."""
    read_parquet = changed.sparkSession.read.parquet
    removed_ids = read_parquet(removed) if removed else None
    return update_manifest(
        read_parquet(manifest), changed, removed_ids, **settings
    ).proofs()


def _compare_manifests(proofs: DataFrame, manifest: str) -> DataFrame:
    """List the IDs added, removed or changed in the input manifest relative to an earlier one."""
    return compare_manifests(proofs.sparkSession.read.parquet(manifest), proofs)


def _verify(
    docs: DataFrame,
    manifest: str,
    root: str | None = None,
    arity: int = 2,
    **settings: list[str],
) -> DataFrame:
    """Verify each row against a saved manifest and report the result per document ID.

    If the published root is given, reject a manifest whose leaves do not hash to that root.
    """
    proofs = docs.sparkSession.read.parquet(manifest)
    if (
        root is not None
        and build_manifest_from_leaves(proofs, arity=arity).root != root.lower()
    ):
        raise SettingError(
            f"at an arity of {arity}, {manifest} does not have the root {root}"
        )
    results = verify_rows(docs, proofs, root=root, **settings)
    return results.select("doc_id", "source", "root", "n_rows", "verified")


def _scan_licenses(
    docs: DataFrame, templates: str | None = None, **settings: float
) -> DataFrame:
    """Detect the licenses that each document references or grants.

    An optional table of (label, text) rows extends the built-in license templates.
    """
    custom_templates = (
        read_templates(docs.sparkSession.read.parquet(templates)) if templates else []
    )
    return scan_licenses(
        docs, index_templates(docs, [*TEMPLATES, *custom_templates]), **settings
    )


def _mine_negatives(embeddings: DataFrame, anchors: str, **settings: int) -> DataFrame:
    """Mine hard negatives for the rows matching the ``--anchors`` SQL predicate."""
    return mine_hard_negatives(embeddings, expr(anchors), **settings)


if __name__ == "__main__":
    main()
