"""Storage for the model registry, the experiment log and trained forests."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import desc

from staycast.config import CHAMPION, PRODUCTION_MODEL
from staycast.functions.sql import literal
from staycast.models.forest import Forest
from staycast.models.succession import DECISION_COLUMNS
from staycast.models.training import ForestParams
from staycast.operators.columns import aggregate, with_columns
from staycast.operators.encoding import Encoder
from staycast.runtime import create_local_df
from staycast.schemas import TABLE_SCHEMAS
from staycast.sources.locations import Location, escape_path_segment
from staycast.sources.outputs import JsonDocument
from staycast.sources.tables import read_table, table_path
from staycast.sources.workspace import Workspace


def derive_run_id(*parts: str | int) -> str:
    """Derive a deterministic run id that is stable across retries."""
    return uuid.uuid5(uuid.NAMESPACE_OID, repr(parts)).hex


@dataclass(frozen=True)
class ServedModel:
    """A model version resolved from an alias, with its forest and its input encoder, if one was saved."""

    name: str
    alias: str
    version: int
    run_id: str
    forest: Forest
    encoder: Encoder | None = None


class ModelStore:
    """Model storage in a workspace, overlaid on the optional read-only directory `tables_dir`.

    Once written, the workspace registry takes precedence. Runs and forests are read from both locations.
    """

    def __init__(self, workspace: Workspace, tables_dir: str | None = None) -> None:
        if tables_dir and not Location(workspace.spark, tables_dir).exists():
            raise FileNotFoundError(f"there is no tables folder {tables_dir}")
        self.workspace = workspace
        self.tables_dir = tables_dir

    @classmethod
    def over_tables(cls, spark: SparkSession, tables_dir: str) -> "ModelStore":
        """Create a store that reads from `tables_dir` and writes changes to a new scratch workspace."""
        return cls(Workspace.scratch(spark), tables_dir)

    def history(self) -> DataFrame:
        """Return the registry with the promotion job's decision for each version, or null if there is none."""
        workspace_table = self.workspace.table("model_versions")
        stored = (
            workspace_table.read()
            if workspace_table.exists()
            else self._given("model_versions")
        )
        null_columns = {
            name: f"CAST(NULL AS {dtype})"
            for name, dtype in DECISION_COLUMNS.items()
            if name not in stored.columns
        }
        return with_columns(stored, null_columns)

    def replace_history(self, history: DataFrame) -> None:
        self.workspace.table("model_versions").replace(history)

    def versions(self) -> DataFrame:
        return self.history().drop(*DECISION_COLUMNS)

    def replace_versions(self, versions: DataFrame) -> None:
        """Overwrite the registry, preserving the promotion decisions of retained versions."""
        join_keys = ["model_name", "model_version"]
        self.replace_history(
            versions.join(
                self.history().select(*join_keys, *DECISION_COLUMNS), join_keys, "left"
            )
        )

    def runs(self) -> DataFrame:
        workspace_runs = self.workspace.log("training_runs").read(
            schema=TABLE_SCHEMAS["training_runs"]
        )
        return self._given("training_runs").union(workspace_runs)

    def log_runs(
        self, idempotency_key: str, records: Iterable[Mapping[str, Any]]
    ) -> None:
        """Append finished runs to the experiment log, once per `idempotency_key`."""
        finished_runs = ({"run_status": "finished", **record} for record in records)
        runs_df = create_local_df(
            self.workspace.spark, finished_runs, TABLE_SCHEMAS["training_runs"]
        )
        self.workspace.log("training_runs").append(idempotency_key, runs_df)

    def save_forest(
        self, run_id: str, forest: Forest, params: ForestParams, **metadata: Any
    ) -> Forest:
        """Save a run's forest with its input names, parameters and extra metadata, and return the reloaded forest."""
        self.workspace.log("forest_nodes").append(
            run_id, forest.nodes.selectExpr(f"{literal(run_id)} AS run_id", "*")
        )
        self.description(run_id).merge(
            {"input_names": forest.input_names, "params": asdict(params), **metadata}
        )
        return self.load_forest(run_id)

    def description(self, run_id: str) -> JsonDocument:
        """Return the metadata document that `save_forest` writes for a run."""
        return self.workspace.document(f"forests/{escape_path_segment(run_id)}")

    def load_forest(
        self, run_id: str, input_names: Sequence[str] | None = None
    ) -> Forest:
        """Load a run's forest. `input_names` may be omitted if it was saved with `save_forest`."""
        node_log = self.workspace.log("forest_nodes")
        if input_names is None:
            input_names = self.description(run_id).read()["input_names"]
        if node_log.entry(run_id).exists():
            return Forest(
                node_log.read(run_id, TABLE_SCHEMAS["forest_nodes"]), input_names
            )
        return Forest(
            self._given("forest_nodes").filter(f"run_id = {literal(run_id)}"),
            input_names,
        )

    def with_input_names(self, runs: DataFrame) -> DataFrame:
        """Add the sorted `input_names` that each run's stored forest splits on, or an empty array if it has none."""
        workspace_nodes = self.workspace.log("forest_nodes").read(
            schema=TABLE_SCHEMAS["forest_nodes"]
        )
        split_nodes = (
            self._given("forest_nodes").union(workspace_nodes).filter("left_node >= 0")
        )
        run_inputs = aggregate(
            split_nodes,
            ["run_id"],
            "sort_array(collect_set(input_name)) AS input_names",
        )
        return with_columns(
            runs.join(run_inputs, "run_id", "left"),
            {"input_names": "coalesce(input_names, array())"},
        )

    def holder(self, model_name: str, alias: str) -> Row | None:
        """Return the registry row of the version that `alias` points to, or None if it is unassigned."""
        matches = self.versions().filter(
            f"model_name = {literal(model_name)} AND model_alias = {literal(alias)}"
        )
        return matches.orderBy(desc("model_version")).first()

    def resolve(
        self, model_name: str = PRODUCTION_MODEL, alias: str = CHAMPION
    ) -> ServedModel | None:
        """Resolve an alias to a model for scoring. Return None if the alias is unassigned or its forest is missing.

        Raises LookupError if the forest has split nodes but no input names, since every row would get the same score.
        """
        version = self.holder(model_name, alias)
        if version is None:
            return None
        metadata = self.description(version.run_id).read()
        forest = self.load_forest(
            version.run_id, metadata.get("input_names", version.input_names)
        )
        if not forest.n_nodes:
            return None
        if not forest.input_names and forest.n_nodes > len(forest.tree_sizes):
            raise LookupError(
                f"version {version.model_version} of {model_name} has no input names"
            )
        encoder = Encoder(**metadata["encoder"]) if metadata.get("encoder") else None
        return ServedModel(
            model_name, alias, version.model_version, version.run_id, forest, encoder
        )

    def _given(self, table_name: str) -> DataFrame:
        spark = self.workspace.spark
        if (
            self.tables_dir
            and Location(spark, table_path(self.tables_dir, table_name)).exists()
        ):
            return read_table(spark, self.tables_dir, table_name)
        return create_local_df(spark, [], TABLE_SCHEMAS[table_name])
