"""Shuffle small records, one per word of a corpus, as binary packets.

As individual rows, these records would be several times the size of the text. Instead, all records that a batch sends
to one bucket are serialized into a single packet. Packets are byte-transposed so that Spark's shuffle compression can
exploit the long runs in the high bytes of ids and positions.

A very large corpus has more buckets than a batch has records. In that case packets are first sent to intermediate
*hubs*, each of which merges records from many batches for a range of buckets and repacks them. This costs an extra
shuffle but avoids tiny packets in both stages.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from math import ceil, isqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, spark_partition_id

from adtally.llm import ragged
from adtally.llm.runtime import Batches, map_texts
from adtally.llm.words import mix64
from adtally.session import get_shuffle_partitions

# A combiner: updates records in place with the partial result for their key, and returns a mask of the
# representatives that must still be combined with the key's other records.
type Delegates = Callable[[np.ndarray], np.ndarray]

PACKET_SCHEMA = "address bigint, parcel binary"
RECORDS_PER_BUCKET = 1_000_000
# Up to this many buckets, a batch has enough words to put a few dozen records in each bucket's packet.
MOST_DIRECT_BUCKETS = 16_384
# Prefix on each record sent to a hub: the index of its bucket within that hub.
LABEL = np.dtype("<u4")


@dataclass(frozen=True)
class ShuffleRoute:
    """The number of ``buckets``, in total and ``per_hub``. If ``per_hub`` is 1, packets go directly to their buckets."""

    buckets: int
    per_hub: int


def buckets_for(num_records: int) -> int:
    """Return the number of buckets needed for each to fit in a task's memory."""
    return num_records // RECORDS_PER_BUCKET + 1


def plan_shuffle_route(num_records: int) -> ShuffleRoute:
    """Choose a direct or two-stage shuffle. Using about sqrt(buckets) hubs balances packet sizes across both stages."""
    num_buckets = buckets_for(num_records)
    return ShuffleRoute(
        num_buckets, isqrt(num_buckets) if num_buckets > MOST_DIRECT_BUCKETS else 1
    )


def _as_byte_matrix(records: np.ndarray) -> np.ndarray:
    return records.view(np.uint8).reshape(len(records), records.itemsize)


def _pack_records(table: np.ndarray, addresses: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )
    table, offsets = table.take(order, axis=0), ragged.find_run_offsets(
        addresses[order]
    )
    packets = [
        table[start:end].T.tobytes() for start, end in pairwise(offsets.tolist())
    ]
    return pa.record_batch(
        {
            "address": addresses[order[offsets[:-1]]].astype(np.int64),
            "parcel": pa.array(packets, pa.binary()),
        }
    )


def pack(
    records: np.ndarray, hashes: np.ndarray, route: ShuffleRoute
) -> pa.RecordBatch:
    """Serialize a structured array into packets. Records with equal ``hashes`` are routed to the same bucket."""
    bucket_ids = hashes % np.uint64(route.buckets)
    if route.per_hub == 1:
        return _pack_records(_as_byte_matrix(records), bucket_ids)
    hub_ids, labels = np.divmod(bucket_ids, np.uint64(route.per_hub))
    return _pack_records(
        np.hstack([_as_byte_matrix(labels.astype(LABEL)), _as_byte_matrix(records)]),
        hub_ids,
    )


def build_packets(
    docs: DataFrame,
    extract_records: Callable[[pa.RecordBatch], np.ndarray],
    combiner: Delegates,
    route: ShuffleRoute,
) -> DataFrame:
    """Extract records with ``key`` and ``doc_id`` fields from each batch of documents and serialize them into packets.

    To avoid skew from hot keys, only the representatives selected by ``combiner`` are bucketed by key. The remaining
    records are bucketed by document.
    """

    def pack_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        records = extract_records(batch)
        return pack(
            records,
            np.where(combiner(records), records["key"], mix64(records["doc_id"])),
            route,
        )

    # Sort so that a retried task selects the same representatives.
    return map_texts(
        docs.sortWithinPartitions("doc_id", "text"), pack_batch, PACKET_SCHEMA
    )


def _unpack_records(batches: Batches, record_bytes: int) -> Iterator[tuple[int, bytes]]:
    for batch in batches:
        for address, packet in zip(
            batch["address"].to_pylist(), batch["parcel"].to_numpy(False)
        ):
            yield address, np.frombuffer(packet, np.uint8).reshape(
                record_bytes, -1
            ).T.tobytes()


def _partition_by_address(packets_df: DataFrame, turn: Column) -> DataFrame:
    """Repartition packets by ``turn`` modulo the partition count, and sort each partition by address."""
    num_partitions = get_shuffle_partitions(packets_df.sparkSession)
    partitioned_df = packets_df.withColumn(
        "task", (turn % num_partitions).cast("int")
    ).repartitionById(num_partitions, "task")
    return partitioned_df.drop("task").sortWithinPartitions("address")


def _route_through_hubs(
    packets_df: DataFrame, route: ShuffleRoute, record_dtype: np.dtype
) -> DataFrame:
    """Shuffle packets to their hubs and repack them by bucket, using a bounded buffer."""
    labelled_bytes = LABEL.itemsize + record_dtype.itemsize
    flush_threshold = RECORDS_PER_BUCKET * labelled_bytes

    def repack_buffer(hub_id: int, buffer: bytearray) -> pa.RecordBatch:
        labels, table = np.hsplit(
            np.frombuffer(buffer, np.uint8).reshape(-1, labelled_bytes),
            [LABEL.itemsize],
        )
        return _pack_records(
            table,
            np.frombuffer(labels.tobytes(), LABEL) + np.uint64(hub_id * route.per_hub),
        )

    def repack_partition(batches: Batches) -> Batches:
        for hub_id, hub_packets in groupby(
            _unpack_records(batches, labelled_bytes), itemgetter(0)
        ):
            buffer = bytearray()
            for _, payload in hub_packets:
                if len(buffer) >= flush_threshold:
                    yield repack_buffer(hub_id, buffer)
                    buffer = bytearray()
                buffer += payload
            yield repack_buffer(hub_id, buffer)

    # Spread each hub over any spare partitions. Salt by source partition so that a retried map task sends every
    # record to the same destination.
    num_salts = max(
        get_shuffle_partitions(packets_df.sparkSession)
        // ceil(route.buckets / route.per_hub),
        1,
    )
    return _partition_by_address(
        packets_df, col("address") * num_salts + spark_partition_id() % num_salts
    ).mapInArrow(repack_partition, PACKET_SCHEMA)


def shuffle_and_reduce(
    packets_df: DataFrame,
    route: ShuffleRoute,
    record_dtype: np.dtype,
    reducer: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
    combiner: Delegates | None = None,
) -> DataFrame:
    """Shuffle packets to their buckets and apply ``reducer`` to each bucket's records, in no guaranteed order.

    A hot key can still arrive from every batch. If given, ``combiner`` runs whenever a bucket has grown by twice its
    expected size, and all records except its representatives are reduced early. Memory use then depends only on the
    number of distinct keys.
    """
    max_growth_bytes = 2 * RECORDS_PER_BUCKET * record_dtype.itemsize

    def reduce_partition(batches: Batches) -> Batches:
        for _, bucket_packets in groupby(
            _unpack_records(batches, record_dtype.itemsize), itemgetter(0)
        ):
            buffer = bytearray()
            flush_threshold = max_growth_bytes
            for _, payload in bucket_packets:
                buffer += payload
                if combiner and len(buffer) > flush_threshold:
                    records = np.frombuffer(buffer, record_dtype)
                    is_representative = combiner(records)
                    yield reducer(records[~is_representative])
                    buffer = bytearray(records[is_representative].tobytes())
                    flush_threshold = len(buffer) + max_growth_bytes
            yield reducer(np.frombuffer(buffer, record_dtype))

    routed_df = (
        packets_df
        if route.per_hub == 1
        else _route_through_hubs(packets_df, route, record_dtype)
    )
    return _partition_by_address(routed_df, col("address")).mapInArrow(
        reduce_partition, schema
    )
