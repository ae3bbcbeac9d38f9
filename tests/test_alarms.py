"""Temperature alarms of a stream against a plain replay of the files, on made-up readings."""

import json
import os
import random
from datetime import datetime, timedelta

import pandas as pd
import pytest

from bazaar.streaming.alarms import alarm_changes, current_alarms, start_sensor_alarms
from bazaar.workspace import fresh_dir


def made_up_files(count=12):
    """Files of readings around the two thresholds, some late, resent, undated or without a temperature."""
    pick, start, files = random.Random(4), datetime(2024, 3, 1), []
    for number in range(count):
        rows = []
        for sensor in ("a", "b", "c"):
            for _ in range(12):
                at = start + timedelta(minutes=10 * number + pick.randint(-8, 9))
                rows.append((sensor, pick.choice([27.0, 27.9, 28.0, 29.5, 30.0, 31.0, 35.5, None, float("nan")]), pick.choice([str(at), str(at), str(at), "n/a"]), number))
        files.append(rows + (pick.sample(files[-1], 5) if files else []))
    return [[(*row[:3], number) for row in rows] for number, rows in enumerate(files)]


def replay(files):
    latest, alarms = {}, {}
    for rows in files:
        highest = {}
        for sensor, temperature, text, _ in rows:
            if text != "n/a" and temperature is not None and temperature == temperature and (sensor not in latest or datetime.fromisoformat(text) > latest[sensor]):
                key = sensor, datetime.fromisoformat(text)
                highest[key] = max(highest.get(key, temperature), temperature)
        for (sensor, at), temperature in sorted(highest.items()):
            latest[sensor] = at
            own = alarms.setdefault(sensor, [])
            if not own or own[-1][1]:
                if temperature >= 30:
                    own.append([at, None, temperature])
            elif temperature < 28:
                own[-1][1] = at
            else:
                own[-1][2] = max(own[-1][2], temperature)
    return {(sensor, *alarm) for sensor, own in alarms.items() for alarm in own}


@pytest.mark.parametrize("files_per_batch", [1, 5])
def test_alarms_equal_a_replay_after_each_restart(spark, tmp_path, files_per_batch):
    files, root = made_up_files(), fresh_dir(spark, "alarm-test")
    for part in (range(0, 7), range(7, 12)):
        for number in part:
            path = tmp_path / f"{number:03d}.json"
            path.write_text("\n".join(json.dumps(dict(zip(("sensor_id", "temperature", "timestamp", "file_no"), row))).replace("NaN", '"NaN"') for row in files[number]))
            os.utime(path, (1_700_000_000 + number, 1_700_000_000 + number))
        start_sensor_alarms(spark, str(tmp_path), f"{root}/table", f"{root}/checkpoint", files_per_batch=files_per_batch, state_partitions=2).awaitTermination()
        found = {tuple(row) for row in current_alarms(spark, f"{root}/table").collect()}
        assert found == replay(files[: part.stop])


def test_sensors_without_changed_alarms_cost_no_data_frame():
    class State:
        exists = False

        def update(self, value):
            self.exists, self.get = True, value

    def batch(*readings):
        return iter([pd.DataFrame(readings, columns=["file_no", "at", "temperature"])])

    state, follow = State(), alarm_changes(30.0, 28.0)
    assert list(follow(("a",), batch((1, 10, 20.0), (1, 12, 29.0)), state)) == [] and state.get == (12, None, None)
    (found,) = follow(("a",), batch((3, 14, 20.0), (2, 13, 31.0), (2, 12, 40.0), (2, 15, 30.0), (3, 16, 27.0)), state)
    assert found.values.tolist() == [["a", 13, 16, 31.0]] and state.get == (16, None, None)
