"""Segmentation, scoring and embedding models. Only model-sized state is collected to the driver."""
