"""Helpers for creating synthetic landing files and simulating file corruption."""

from collections.abc import Callable
from pathlib import Path

from skyledger.sources.deliveries import write_landing
from tests.support.tables import make_df


def line(temperature=20, hour=10, sky="Hail") -> str:
    forecast = f"{hour:02d}:00;04-03-2024;{temperature};30;{sky};NE;12;70;3;20;40;0"
    return f"Town, Doi Gio;08:00:00;04-03-2024;{forecast}\n"


def deliver_files(spark, folder, delivery: str, files: dict[str, str]) -> None:
    files_df = make_df(spark, files.items(), file_path="string", content="string")
    write_landing(files_df, str(folder), delivery)


def drop(folder: Path, files: dict[str, str]) -> None:
    """Write files directly to a folder, as an external producer would."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(content)


def find_delivered_part(folder: Path, delivery: str, name: str) -> Path:
    (part_file,) = folder.glob(f"_deliveries/{delivery}/*/name={name}/part-*")
    return part_file


def corrupt_checksum(file: Path) -> Callable[[], None]:
    """Write a mismatched checksum for a file and return a callback that removes it."""
    crc_path = file.with_name(f".{file.name}.crc")
    crc_path.write_bytes(
        b"crc\0" + (512).to_bytes(4) + bytes(4 * (file.stat().st_size // 512 + 1))
    )
    return crc_path.unlink
