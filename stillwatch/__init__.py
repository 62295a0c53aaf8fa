"""stillwatch: motion analytics over video frames on Spark.

Frames from many cameras are rows of a batch or streaming DataFrame. The
package imports and stores them, prepares them (resize, gray, blur), keeps a
background model per camera, finds moving regions and reports movement, in
batch and on streams with the same results.
"""

from stillwatch.params import MotionParams

__all__ = ["MotionParams"]
