from pyspark import cloudpickle

import cinesql.sources.listings
import cinesql.streaming.live_accuracy


def test_executor_side_modules_travel_with_their_tasks():
    registered = cloudpickle.list_registry_pickle_by_value()
    assert "cinesql.sources.listings" in registered
    assert "cinesql.streaming.live_accuracy" in registered
