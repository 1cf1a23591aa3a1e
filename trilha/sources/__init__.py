"""Reading raw sources, warehouse layout and the write policies of each layer."""
