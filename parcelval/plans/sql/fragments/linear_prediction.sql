(SELECT coefficient FROM linear_fit WHERE term = 'intercept')
+ area_m2 * (SELECT coefficient FROM linear_fit WHERE term = 'area_m2')
+ frontage_m * (SELECT coefficient FROM linear_fit WHERE term = 'frontage_m')
+ road_width_m * (SELECT coefficient FROM linear_fit WHERE term = 'road_width_m')
+ district_code * (SELECT coefficient FROM linear_fit WHERE term = 'district_code')
