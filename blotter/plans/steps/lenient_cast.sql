SELECT row_id, x, y, community_area, x_coordinate FROM {{typed_projection}}
