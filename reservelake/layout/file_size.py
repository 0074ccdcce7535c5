"""Target sizes for data files."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from reservelake.functions.arithmetic import MB


@dataclass(frozen=True)
class FileSizeRange:
    """Minimum and maximum target file size in bytes."""

    least: int
    most: int

    @property
    def aim(self) -> int:
        """The target file size, with headroom below the maximum in case of an underestimate."""
        return self.most * 9 // 10

    def files_for(self, size_bytes: Column) -> Column:
        """Return the number of equally sized files needed to hold ``size_bytes``."""
        return F.greatest(F.lit(1), F.ceil(size_bytes / self.aim))


RECOMMENDED_FILE_SIZE = FileSizeRange(100 * MB, 250 * MB)
