"""consentlake: a Spark-native consent-aware sensor data lake.

Customer records and two device feeds (a phone accelerometer and a
step-trainer distance sensor) move through three zones:

* landing  - the data as delivered (raw JSON lines or typed tables);
* trusted  - only data linked to customers who agreed to research use;
* curated  - the two feeds paired by device and instant for training.

Everything is expressed with the DataFrame API so that Catalyst can push
filters into scans, prune columns and pick join strategies, and adaptive
query execution can split hot keys at run time.
"""

__version__ = "0.1.0"
