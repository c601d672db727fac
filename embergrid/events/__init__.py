"""Fire events: spatiotemporal clusters of detections, with their growth, origins and perimeters."""
