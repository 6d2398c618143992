"""Tests for Python worker settings that reduce latency on short tasks."""

import socket
from contextlib import suppress

from tillcast.models.splits import prepare_worker
from tillcast.sources.scratch import distribute_package


def test_prepare_worker_enables_tcp_nodelay(spark):
    def get_nodelay_flags(_):
        prepare_worker()
        for descriptor in range(3, 256):
            with suppress(OSError), socket.fromfd(
                descriptor, socket.AF_INET, socket.SOCK_STREAM
            ) as connection:
                yield bool(
                    connection.getsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY)
                )

    distribute_package(spark)
    assert set(
        spark.sparkContext.parallelize([0], 1).flatMap(get_nodelay_flags).collect()
    ) == {True}
